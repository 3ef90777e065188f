"""Writers: text reports, rankings, record exports and result tables."""

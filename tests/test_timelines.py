"""Questions about the order of records, against plain Python. All records are made up."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from loglens.operators import importance, overlap, timelines

START = dt.datetime(2024, 5, 1, 23, 30)
FIELDS = ["file_id", "line_no", "date", "server_ip", "user_id", "user_ip", "dst_host", "dst_param"]
PAGES = ["/a", "/b", "/", "/c"]


@pytest.fixture(scope="module")
def rows():
    """Requests within a few hours; one user and one address are on most of them."""
    random = np.random.default_rng(12)
    out = []
    for n in range(1200):
        at = START + dt.timedelta(seconds=int(random.integers(0, 9000)))
        user = "busy" if random.random() < 0.6 else random.choice(["u1", "U1", "", "é"])
        address = "192.0.2.1" if random.random() < 0.7 else f"192.0.2.{random.integers(2, 9)}"
        out.append((1, n, str(at), "s", str(user), address, f"h{random.integers(0, 4)}", str(random.choice(PAGES)) + "x"))
    quiet = START + dt.timedelta(days=3)
    out += [(2, k, str(quiet + dt.timedelta(minutes=30 * k)), "s", "u1", "192.0.2.77", f"h{k % 2}", "/ax") for k in range(4)]
    return out + out[:50] + [(3, 1, "2024-02-30 10:00:00", "s", "u1", "192.0.2.1", "h1", "/a"), (3, 2, "", "s", "u1", "192.0.2.1", "h1", "/a")]


@pytest.fixture(scope="module")
def records(spark, rows):
    return spark.createDataFrame([dict(zip(FIELDS, r)) for r in rows], "file_id long, line_no int, " + ", ".join(f"{c} string" for c in FIELDS[2:]))


def dated(rows):
    return [(*r[:2], dt.datetime.fromisoformat(r[2]), *r[3:]) for r in dict.fromkeys(rows) if r[0] != 3]


@pytest.fixture(params=[3600, 45])
def piece(request, monkeypatch):
    monkeypatch.setattr(timelines, "_piece", lambda length_us=0, make=timelines._piece: make(length_us or request.param * 1_000_000))


def test_successive_users_of_an_address(rows, records, piece):
    want = []
    by_address = defaultdict(list)
    for _, _, at, _, user, address, _, _ in dated(rows):
        by_address[address].append((at, user))
    for address, own in by_address.items():
        for user, stretch in groupby(sorted(own), key=lambda r: r[1]):
            stretch = list(stretch)
            want.append((address, user, stretch[0][0], stretch[-1][0], len(stretch)))
    assert sorted(map(tuple, timelines.user_ip_history(records).collect())) == sorted(want)


def test_moves_between_hosts(rows, records, piece):
    moves, users = Counter(), defaultdict(set)
    by_user = defaultdict(set)
    for _, _, at, _, user, _, host, _ in dated(rows):
        by_user[user].add((at, host))
    for user, own in by_user.items():
        for (before, a), (now, b) in pairwise(sorted(own)):
            if a != b and now - before <= dt.timedelta(minutes=30):
                moves[a, b] += 1
                users[a, b].add(user)
    assert {tuple(r) for r in timelines.host_transitions(records).collect()} == {(*k, n, len(users[k])) for k, n in moves.items()}


def test_users_behind_an_address_at_a_time(spark, rows, records, piece):
    random = np.random.default_rng(3)
    asked = [(f"192.0.2.{random.integers(1, 12)}", START + dt.timedelta(seconds=int(random.integers(-600, 400_000)))) for _ in range(80)]
    asked += [(r[5], dt.datetime.fromisoformat(r[2])) for r in rows[:20]]
    want = []
    for address, at in set(asked):
        own = [(r[2], r[4]) for r in dated(rows) if r[5] == address and r[2] <= at]
        seen = max(own)[0] if own else None
        want.append((address, at, seen, sorted({u for t, u in own if t == seen})))
    questions = spark.createDataFrame([*asked, asked[0], (None, START), ("192.0.2.1", None)], "user_ip string, asked_at timestamp")
    assert sorted(map(str, map(tuple, timelines.users_behind(records, questions).collect()))) == sorted(map(str, want))


@pytest.mark.parametrize(("series", "seconds"), [(["/a", "/b", "/c"], 1800), (["/a", "/", "/a"], 60), (["/b"], 60), (["/a", "/none"], 1800)])
def test_series_of_pages(rows, records, series, seconds):
    want = set()
    for user, start in {(r[4], r[2]) for r in dated(rows) if r[7].startswith(series[0])}:
        way = [start]
        for page in series[1:]:
            later = [r[2] for r in dated(rows) if r[4] == user and r[7].startswith(page) and way[-1] < r[2] <= start + dt.timedelta(seconds=seconds)]
            if not later:
                break
            way.append(min(later))
        want.add((user, start, len(way), way[-1]))
    found = timelines.visit_funnel(records, series, seconds).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


@pytest.mark.parametrize("moves", [
    [("a", "b", 1), ("b", "a", 5)],
    [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("d", "a", 1), ("e", "end", 7)],
    [("hub", f"h{i}", i + 1) for i in range(30)] + [(f"h{i}", "hub", 1) for i in range(0, 30, 2)],
    [],
])
def test_importance_solves_its_equations(spark, moves):
    hosts = {h for m in moves for h in m[:2]}
    out = Counter()
    for a, _, n in moves:
        out[a] += n
    want = dict.fromkeys(hosts, 1 / max(len(hosts), 1))
    for _ in range(400):
        rest = (0.15 + 0.85 * sum(want[h] for h in hosts if h not in out)) / max(len(hosts), 1)
        now = dict.fromkeys(hosts, rest)
        for a, b, n in moves:
            now[b] += 0.85 * want[a] * n / out[a]
        want = now
    found = {r.dst_host: r.importance for r in importance.host_importance(spark.createDataFrame(moves, "from_host string, to_host string, n long")).collect()}
    assert found == pytest.approx(want, rel=1e-3)


def test_shared_users_of_two_days_from_summaries(spark):
    days = {"2024-05-01": range(0, 60_000), "2024-05-02": range(30_000, 70_000), "2024-05-03": range(-1, 1)}
    parts = [spark.range(own.start, own.stop).selectExpr(f"'{day} 10:00:00' date", "if(id < 0, '', concat('u', id)) user_id") for day, own in days.items()]
    records = parts[0].union(parts[1]).union(parts[2]).union(parts[2])
    for r in overlap.daily_user_overlap(overlap.daily_user_summaries(records)).collect():
        one, other = set(days[str(r.day)]), set(days[str(r.later_day)])
        allowed = 0.05 * len(one | other)
        assert r.day < r.later_day
        assert abs(r.users - len(one)) <= allowed and abs(r.later_users - len(other)) <= allowed and abs(r.shared - len(one & other)) <= allowed

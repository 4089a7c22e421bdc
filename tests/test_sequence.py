"""The snapshot sequence equals a plain per-platform ordering, across days, ties and gaps."""

from datetime import datetime, timedelta, timezone

from ladderlake.operators.history import snapshot_sequence
from ladderlake.schemas import PLAYER_SNAPSHOTS


def test_sequence_matches_plain_ordering(spark):
    base = datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc)
    # Made-up snapshots: several per day, an equal timestamp, a gap of days, two platforms.
    times = [0, 20, 20, 45, 60 * 24 * 3, 60 * 24 * 3 + 5, 60 * 24 * 10]
    rows = []
    for platform, shift in (("kr", 0), ("euw", 7)):
        for k, minutes in enumerate(times):
            sid = 100 * (1 + shift) + (len(times) - k)
            at = base + timedelta(minutes=minutes + shift)
            for p in range(2):
                rows.append((sid, platform, at, "MASTER", "n#t", f"p{p}", 1, "I", 1, 1))
    df = spark.createDataFrame(rows, PLAYER_SNAPSHOTS)
    got = {r.snapshot_id: (r.prev_snapshot_id, r.next_snapshot_id, r.position) for r in snapshot_sequence(df).collect()}
    want = {}
    for platform in ("kr", "euw"):
        ordered = sorted({(at, sid) for sid, pf, at, *_ in rows if pf == platform})
        for i, (_, sid) in enumerate(ordered):
            prev = ordered[i - 1][1] if i else None
            nxt = ordered[i + 1][1] if i + 1 < len(ordered) else None
            want[sid] = (prev, nxt, i + 1)
    assert got == want

"""Plain-Python restatements of the merges, run record by record, for equivalence tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from reelflow.schemas import HISTORY_COLUMNS, TRACKED_FIELDS

LOW = dt.datetime.min
DATA_COLUMNS = HISTORY_COLUMNS[:17]


def _rank(r):
    return (r["valid_from"] is not None, r["valid_from"] or LOW, r["updated_at"] is not None,
            r["updated_at"] or LOW, r["created_at"] is not None, r["created_at"] or LOW)


def scd2_merge(history: list[dict], batch: list[dict], now, tracked=TRACKED_FIELDS) -> list[dict]:
    """One type-2 merge, exactly as a record-at-a-time store would apply it."""
    out = [dict(r) for r in history]
    by_key = defaultdict(list)
    for i, r in enumerate(out):
        by_key[r["video_id"]].append(i)
    for b in batch:
        opens = [i for i in by_key.get(b["video_id"], []) if out[i]["valid_to"] is None]
        cur = max(opens, key=lambda i: _rank(out[i])) if opens else None
        if cur is not None and all(out[cur][t] == b[t] for t in tracked):
            continue
        if cur is not None:
            out[cur]["valid_to"] = now
            out[cur]["updated_at"] = now
        new = {c: b.get(c) for c in DATA_COLUMNS}
        new.update(valid_from=now, valid_to=None, created_at=now, updated_at=now)
        out.append(new)
        by_key[b["video_id"]].append(len(out) - 1)
    return out


def rows_key(rows: list[dict], columns: list[str]):
    """Rows as a sorted multiset of tuples (lists as tuples)."""
    def norm(v):
        return tuple(v) if isinstance(v, list) else v
    return sorted((tuple(norm(r[c]) for c in columns) for r in rows), key=repr)

"""Land a table as a sequence of files in arrival order, for streaming replays."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def land_in_files(table_path: str, out_dir: str, parts: int, start: int = 0, stop: int | None = None,
                  order: str = "seq") -> list[str]:
    """Write rows ``[start, stop)`` of the table, sorted by ``order``, as ``parts`` files."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    stop = table.num_rows if stop is None else stop
    os.makedirs(out_dir, exist_ok=True)
    written = []
    step = max(1, -(-(stop - start) // parts))
    for i, lo in enumerate(range(start, stop, step)):
        path = os.path.join(out_dir, f"part-{start + i:06d}.parquet")
        pq.write_table(table.slice(lo, min(step, stop - lo)), path)
        written.append(path)
        time.sleep(0.01)
    return written


def land_rows(out_dir: str, name: str, rows: dict, schema: pa.Schema) -> str:
    """Write a small extra file (for example a far-future marker row)."""
    path = os.path.join(out_dir, f"{name}.parquet")
    pq.write_table(pa.table(rows, schema=schema), path)
    return path

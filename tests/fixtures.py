"""Write small invented tables to a fresh folder for boundary-case tests."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "user_behavior": pa.schema([("seq", pa.int64()), ("user_id", pa.int64()), ("item_id", pa.int64()),
                                ("category_id", pa.int32()), ("behavior", pa.string()), ("ts", pa.int64())]),
    "access_log": pa.schema([("seq", pa.int64()), ("line", pa.string())]),
    "ad_clicks": pa.schema([("seq", pa.int64()), ("user_id", pa.int64()), ("ad_id", pa.int64()),
                            ("province", pa.string()), ("city", pa.string()), ("ts", pa.int64())]),
    "marketing_events": pa.schema([("seq", pa.int64()), ("user_id", pa.string()), ("behavior", pa.string()),
                                   ("channel", pa.string()), ("ts", pa.int64())]),
    "login_events": pa.schema([("seq", pa.int64()), ("user_id", pa.int64()), ("ip", pa.string()),
                               ("event_type", pa.string()), ("ts", pa.int64())]),
    "order_events": pa.schema([("seq", pa.int64()), ("order_id", pa.int64()), ("event_type", pa.string()),
                               ("pay_id", pa.string()), ("ts", pa.int64())]),
    "receipts": pa.schema([("pay_id", pa.string()), ("pay_channel", pa.string()), ("ts", pa.int64())]),
    "app_signins": pa.schema([("seq", pa.int64()), ("device_id", pa.string()), ("user_id", pa.int64()), ("ts", pa.int64())]),
}


def tables(**rows_by_table) -> str:
    """Folder holding each given table (rows as tuples in schema order); others empty."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema)}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder

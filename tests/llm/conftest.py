import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import spark  # the session fixture also serves this folder


# Invented texts for the tests, with nulls, ties, repeated rows, odd spaces and a very long text.
PROSE = ("the river ran past the old mill and the miller of the town was there with a cart for the corn "
         "that he had to take to the market by the evening as it was the last day of the week and it would rain "
         "on the road from the hills so he asked for help and they went with him in the cold light of the morning")
ROWS = [
    (1, PROSE, "en", "a"), (2, PROSE + " again", "en", "a"), (2, PROSE + " again", "en", "a"), (3, None, None, None),
    (4, "", "en", "b"), (None, PROSE.upper(), "en", None), (5, " \n\t ", None, "b"), (6, "one two", "en", "b"),
    (7, "a  b\n\n c d 中文 <|endoftext|> x ", "de", "ｚ"), (8, ("long words here " * 9 + "\n") * 1500, "en", "\U0001f600"),
    (9, "spam### spam### " * 40, "en", "a"), (10, PROSE.replace("miller", "baker"), "en", "b"),
]
CLASHING = ("size", "length", "shard", "slot", "start", "row", "rules", "fingerprint", "sequence_id", "count", "score")


def write_documents(rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    columns = {"doc_id": pa.array([r[0] for r in rows], pa.int64())}
    columns |= {name: pa.array([r[i] for r in rows], pa.string()) for i, name in ((1, "text"), (2, "lang"), (3, "source"))}
    columns["n_chars"] = pa.array([len(r[1] or "") for r in rows], pa.int64())
    columns |= {name: pa.array(["x"] * len(rows), pa.string()) for name in CLASHING}
    pq.write_table(pa.table(columns), os.path.join(folder, "documents.parquet"))
    return folder


@pytest.fixture(scope="session")
def documents_dir():
    return write_documents(ROWS)


@pytest.fixture(scope="session")
def empty_dir():
    return write_documents([])

"""Helpers for building small test corpora. All languages, texts, insults and personal data are synthetic."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkline.llm.tables import TABLE_SCHEMAS
from rinkline.runtime import create_local_dataframe

SYLLABLES = {
    "north": "th er on an re he in ed nd ing ble tion".split(),
    "south": "ñ ción os as ra do que mi ja ado ue ez".split(),
    "east": "sch ung keit ei ver ge ü ach lich zu pf tz".split(),
}
INSULTS = ("grubwit", "snarfle", "blatherskite")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "a b c\x1cd\x00e",
    "😀 漢字 İß",
    "\n\nla\n\nla\n",
]


def generate_text(seed, num_words=80, language="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def insert_passages(text, *passages):
    """Insert the passages between the words of `text` at roughly even intervals."""
    words = text.split(" ")
    for i, passage in enumerate(passages, 1):
        words.insert(i * len(words) // (len(passages) + 1), passage)
    return " ".join(words)


def is_held_out(doc_id, fifth=0):
    return zlib.crc32(str(doc_id).encode()) % 5 == fifth


def document(doc_id, text, lang="north", source=None):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_dataframe(spark, rows, schema=TABLE_SCHEMAS["documents"]):
    return create_local_dataframe(spark, rows, schema).repartition(3)


def make_documents_df(spark, texts):
    """Build a documents DataFrame from `texts`, with doc IDs starting at 0."""
    return make_dataframe(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def write_corpus(data_dir, **tables):
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def connect_to_corpus(data_dir):
    """Return a DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection

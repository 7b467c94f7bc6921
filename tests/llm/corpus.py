"""Small test corpora. All languages, texts and insults are synthetic."""

import random
from collections.abc import Iterable
from itertools import cycle

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
)

# Language code -> (common words, syllables used to generate other words).
LANGUAGES = {
    "aa": ("ka te no ri su mo".split(), "ka ta mi no ru shi ko ya ne to ha ze".split()),
    "bb": (
        "el ün dov ib ag vel".split(),
        "bel dür gov lib ög vad plü edv ulg bla fé ild".split(),
    ),
    "cc": ("и на не он до за".split(), "ра но ви сто ли за мо пре ду ко те жи".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12345 !!!",
    "\x00\x1c\x85 \xa0é",
    "𝒜😀 İß\n\n",
]

# Output and intermediate column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "score kept count label digest content words key node root size salt shard slot bucket end "
    "position length n_tokens n_words token_ids decoded lang_pred fingerprint weight depth a.b `c"
).split()


def generate_prose(n_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang} {seed}")
    common_words, syllables = LANGUAGES[lang]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(common_words, weights=[8, 5, 4, 3, 2, 1])[0]
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], weights=[85, 5, 7, 3], k=n_words)
    return "".join(generate_word() + sep for sep in separators).rstrip(" ,.\n") + "."


def generate_multilingual_rows(
    count: int, n_words: int = 120, first_id: int = 0
) -> list[tuple]:
    """Generate ``(doc_id, text, lang)`` rows, cycling through all languages."""
    id_lang_pairs = zip(range(first_id, first_id + count), cycle(LANGUAGES))
    return [
        (doc_id, generate_prose(n_words, doc_id, lang), lang)
        for doc_id, lang in id_lang_pairs
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a schema string such as ``"id int64, text string"``."""
    arrow_schema = pa.schema([tuple(column.split()) for column in schema.split(",")])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, null IDs and duplicate IDs/rows."""
    duplicate_row = (900, generate_prose(60, 900), "aa")
    return [
        *((800 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (850, generate_prose(40_000, 850), "aa"),
        (None, generate_prose(50, 851), "aa"),
        (None, None, None),
        duplicate_row,
        duplicate_row,
        (900, generate_prose(70, 901, "bb"), None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, using a map type so they cannot be compared."""
    map_col = create_map(lit("other"), lit(1))
    return df.withColumns(
        {name: map_col for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def run_sql(statement: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Small test corpora. All words, texts and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = (
    "ba be do du fé fi ga go ka ki la lo ma mi na nü pa po ra re sa so ta tu".split()
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two WORDS",
    "  spaces   around and\u00a0between\u2003words \n",
    "ÀÉ İ ß ſ K \x00 \x1c \x85 end",
    "没有空格的一段文字，还有😀和 ▁ 符号。",
    "same same same same same same",
)


def prose(num_words: int, seed: int) -> str:
    """Generate deterministic random text. Different seeds do not share long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def edge_case_rows(long_words: int = 150_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a null id and the int64 id bounds."""
    duplicate = (500, prose(40, 500))
    rows = [
        (100 + index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, prose(long_words, 499)])
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        (None, prose(30, 501)),
        (-(2**63), prose(20, 502)),
        (2**63 - 1, prose(20, 503)),
    ]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add constant columns with the given space-separated names, plus two whose names require escaping."""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "a.b", "c`d e"], F.lit("extra"))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

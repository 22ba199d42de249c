"""Small test corpora with edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key group part place amount start end spans lines count id rank size score lang_pred position positions "
    "slot shard row_number fingerprint component_id words hash rule rules content winner first second item seed"
).split()

_SYLLABLES = {
    "en": "th er on an ing ly wh ble",
    "de": "sch ung ä keit ö pf ein ß",
    "fr": "eau é ment oi ç aux è que",
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate synthetic words from a small set of syllables for ``lang``."""
    rng = random.Random(str(seed))
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could conflict with an operator's internals."""
    extra_columns = {
        name: lit("mine")
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit("v"))})


def make_dirty_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> tuple[DataFrame, dict[int, str | None]]:
    """Build documents from ``texts``, adding null and empty texts, a null ID, duplicate IDs and extra columns.

    Also return the expected text for each ID after deduplication.
    """
    texts_by_id = dict(enumerate([*texts, None, "", " \t\n", "zz wins"], start=-2))
    rows = [
        *texts_by_id.items(),
        (None, texts_by_id[-2]),
        (-2, texts_by_id[-2]),
        (max(texts_by_id), "aa loses"),
        (max(texts_by_id), None),
    ]
    random.Random(0).shuffle(rows)
    return (
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)).repartition(3),
        texts_by_id,
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return make_df(spark, [], DOCUMENTS_SCHEMA)


def collect_by_id(result: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = result.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}

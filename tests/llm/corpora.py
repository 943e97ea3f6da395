"""Small test corpora. All texts and addresses are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tests.support.tables import read_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket content count digest group hash ids keep kept key last length line lines mark "
    "offset part piece position row salt shard size slot spans start votes"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "É is not é, and İ is not i",
    "é is not é, and İ is not I",
    "no\xa0break\x85next line\x1cfield\x00nul  two  spaces ▁ sign▁ ",
    "It's <|endoftext|> they'RE  <|startoftext|>x\n\n <|endoftext|> 12,345.60 …!?",
    "漢字かな" * 40 + "😀 é ΟΔΟΣ ﬁ",
    "\n\nA line that comes back\r\n a LINE that comes back \nshort\nshort\n",
    "a line that comes back\nshort\n123456789\n123456789é",
    "123456789\n123456789é",
    "a" * 300,
    "ab" * 150 + "a" * 70,
]


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random words, with stop words and line breaks as in natural text."""
    syllables = "ka lo mi ne su ta ri vo pé dan gor lin".split()

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(num_words // 10)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).rstrip()


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = "".join(rng.choices("xyzqw", k=6))
    return " ".join(words)


def generate_edge_case_texts() -> dict[int, str | None]:
    """Generate edge cases, very long texts, exact and near duplicates, and a shared passage."""
    rng = Random(1)
    original = generate_prose(rng, 120)
    long_text = generate_prose(rng, 14_000)
    passage = generate_prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        long_text,
        apply_random_edits(rng, long_text, 30),
        *[original] * 3,
        original.upper(),
    ]
    texts += [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(25)]
    texts += [
        f"{generate_prose(rng, 40)}{sep}{passage}{sep}{generate_prose(rng, 20)}"
        for sep in " \n" * 20
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 200), len(texts) - 2)]
    return dict(zip(rng.sample(ids, len(ids)), texts))


def table(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def with_edge_case_rows(documents: DataFrame) -> DataFrame:
    """Add duplicate rows, duplicate and null IDs, and conflicting column names.

    None of these should affect an operator's result.
    """
    subset = documents.filter("doc_id % 3 = 0")
    without_id = subset.withColumn("doc_id", lit(None).cast("long"))
    without_text = subset.withColumn("text", lit(None).cast("string"))
    combined = documents.union(subset).union(without_id).union(without_text)
    return combined.withColumns(
        {name: when(col("doc_id") % 2 == 0, name) for name in CONFLICTING_COLUMNS}
    )


def read_stored_texts(folder: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_table(folder, "documents")}

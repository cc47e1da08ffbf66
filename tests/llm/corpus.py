"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "north": ["th", "er", "on", "ing", "sh", "ea", "nd", "wh"],
    "south": ["ci", "ón", "ado", "ll", "ue", "ña", "os", "rr"],
    "east": ["ка", "ро", "ст", "ни", "ол", "ве", "ть", "пр"],
}
# Synthetic texts that tend to break tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "123 456 ... !!!",
    "nul\x00byte and \x1c\x1f! separators\x85here\xa0 and there　 too ",
    "İstanbul ΣΟΦΟΣ Straße é ́ 😀👩‍👩‍👧 漢字かな",
    "we'll they're I'M !'s  'd   \n\n  indented\r\n\tline  ",
    "a<|endoftext|> b <|startoftext|>c <|ENDOFTEXT|>  <|endoftext|>\n",
    "x" * 5_000,
]


def make_words(seed: int, count: int, language: str = "north") -> list[str]:
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_prose(seed: int, count: int = 120, language: str = "north") -> str:
    """Generate text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        for word in make_words(seed, count, language)
    )


def make_junk(seed: int, count: int = 120) -> str:
    """Generate low-quality text using one of three corruptions, selected by `seed`."""
    words = make_words(seed, count)
    corrupted = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}$$$" for word in words],
        sorted(words[:4] * 30),
    ]
    return " ".join(corrupted[seed % 3])


def make_documents(spark, rows, num_partitions: int = 3, **extra_columns):
    """Create a DataFrame from (doc_id, text) rows, with extra columns given as lists."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return prose, edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_prose(seed) for seed in range(5)),
                make_prose(99, long_text_words),
            ]
        )
    )
    return [
        *rows,
        (50, make_prose(50)),
        (50, make_prose(50)),
        (51, make_prose(51)),
        (51, make_prose(52)),
        (None, make_prose(53)),
        (None, None),
    ]


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with those an operator creates."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)

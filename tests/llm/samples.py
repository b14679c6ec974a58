"""Synthetic text samples shared across operator tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two Words",
    "it's  they'll\n\n  we've \u00a0 a\u00a0b \u2003c\u3000 d \u0085 e\x1cf  ",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "日本語のテキスト。😀😀😀 👩\u200d👩\u200d👧 \U000323b0's \u088f's",
    "<|endoftext|> a<|startoftext|>b <unk> </s> ▁x \x00 � \ufeff",
    "3.14 ½ ١٢٣ #*$%&|<> ...!!!",
    "same line\nsame line\n \n \nsame line\r\nother",
    "a" * 5_000,
    "ha " * 400,
]


def make_vocabulary(syllables: str, size: int, seed: int = 0) -> list[str]:
    """Generate synthetic words, each made of one to three of the given syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(size)
    ]


WORDS = make_vocabulary(
    "ka lo mi ne su ta ri po ve du sha gor lin bel fen dra wu zé", 3_000
)


def generate_text(n_words: int, seed: int, vocabulary: list[str] = WORDS) -> str:
    """Generate text from random words, with occasional full stops and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=n_words)
    return "".join(
        rng.choice(vocabulary) + separator for separator in separators
    ).strip()


def make_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame from ``texts``, with sequential IDs from 0 unless ``ids`` is given."""
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )

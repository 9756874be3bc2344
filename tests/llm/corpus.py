"""Small synthetic test corpora that cover text edge cases."""

import random

from clicktide.sources.tables import from_rows

SYLLABLES = [
    "an",
    "ber",
    "co",
    "dé",
    "en",
    "for",
    "gu",
    "he",
    "in",
    "lo",
    "mü",
    "ne",
    "or",
    "pa",
    "re",
    "st",
    "the",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\v\f",
    "one",
    "ONE",
    "Two  words",
    "É İ ß ΑΣ e\u0301 \u00a0\u2003 ﬁ \u0000 \x1c\x85 ▁x 👩‍👩‍👧 漢字かな \U0010fffd \ufffd",
    "It's 3.14, isn't it?! <|endoftext|> a<|startoftext|>b <s></s> <unk> <0x41> 'LL ,'s",
    "  leading   and" + " " * 41 + "trailing  \n\n",
    "a" * 3_000,
    "ab" * 700 + "é" * 300,
    "the same line\n" * 40 + "\n \nthe same line \r\n",
    "# | $$ <b> & %% * " * 20,
    "Released under the MIT License. mit-license MIT\nlicense; Apache License, GNU General Public License",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def build_test_corpus() -> dict[int, str | None]:
    """Map non-sequential ids to edge cases, prose, exact and near-duplicates, a shared passage and a very long text."""
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *(generate_text(seed, 10 + 7 * seed) for seed in range(2, 25)),
        generate_text(5, 45),
        generate_text(5, 45),
    ]
    texts += [mutate_text(generate_text(30, 200), seed, seed % 9) for seed in range(14)]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(seed + 100, 30)}"
        for seed in range(40, 52)
    ]
    texts.append(f"{generate_text(60, 180_000)} {passage}")
    ids = random.Random(0).sample(range(-50, 500), len(texts) - 2) + [
        2**63 - 1,
        -(2**63),
    ]
    return dict(zip(ids, texts))


def make_documents_df(spark, texts):
    """Create a documents DataFrame from an id-to-text mapping or a list of ``(id, text)`` pairs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return from_rows(spark, rows, "doc_id bigint, text string").repartition(3)


def collect_by_id(df, *columns) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}

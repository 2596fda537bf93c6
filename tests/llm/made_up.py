"""Small test corpora. All text, addresses and credentials are synthetic."""

import random

from payweir.sources.tables import create_local_dataframe

SYLLABLES = {
    "aa": "ka lo mi nu ta re so vi pa du".split(),
    "bb": "sch eit ung ber gen lich auf ter zu pf".split(),
    "cc": "ción que ado ñe ía rro lla ez güe dor".split(),
    "dd": "да не про ст ов ый ка ли же вы".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_word(text: str, position: int, replacement: str = "changed") -> str:
    words = text.split(" ")
    words[position] = replacement
    return " ".join(words)


def make_documents_df(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a multi-partition DataFrame. Non-tuple rows use their index as the ID."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' intermediate columns."""
    column_names = (
        "key row draw score spans matches fingerprint component_id first data origin shard "
        "votes label block epoch position n_tokens host path rule verdict rank _nth _salt"
    ).split()
    extra_columns = [
        f"'extra' AS {name}" for name in column_names if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "map(1, 2) AS `odd.name`")


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def generate_tokenizer_edge_cases(count: int, seed: int = 0) -> list[str]:
    """Generate random strings that exercise edge cases in pre-tokenization rules."""
    fragments = [
        *" \t\n\r\x00\x1c\x85\xa0\u2003\u3000'!.,09a\xe9\u0301\xb2\u4e2d\U0001f600\ufffd",
        *"'s 't 're 've 'm 'll 'd 'S 'l 'r the ing <|endoftext|> <|endof <s> </s> <0x41>".split(),
        *["  ", " ", " ", " the", "\U00010d4a", "\U000323b0", "\ua7ce"],
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]

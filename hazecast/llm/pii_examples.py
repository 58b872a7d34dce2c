"""Synthetic annotated sentences for training the PII model when no labelled data is available.

All values are randomly generated. In a template, ``#`` is a digit, ``x`` a hexadecimal digit, ``W`` a
word, ``B`` a number up to 255, ``N`` a day or month, and ``L`` a Luhn check digit.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    passes_luhn,
)

PII_FORMATS = {
    "email": (
        "W.W@W.com",
        "W##@W.W.org",
        "W [at] W [dot] com",
        "W(at)W.de",
        "W at W dot org",
        "W.W @ W.net",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "2001:db8:xxxx:xxx:xxxx:xx:xxxx:xxxx",
        "fe80::xxxx:xxx",
        "2a0x:xxx::x",
    ),
    "card": (
        "4##############L",
        "5### #### #### ###L",
        "4###.####.####.###L",
        "5###/####/####/###L",
        "4###_####_####_###L",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #######",
        "(###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
}
# Formats that count as PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("##########", "#### ####", "### ### ###"),
}
HARD_NEGATIVE_FORMATS = (
    "################",
    "#############",
    "#######",
    "20##-N-N",
    "N.N.19##",
    "N:N:N",
    "19##-20##",
    "19## 19## 20## 20##",
    "## ### ###",
    "###.###.###",
    "#####.####",
    "#.#.7###.###",
    "978-#-###-#####-#",
    "xx:xx:xx",
    "+#.###",
    "+## ###",
    "W @ #.W",
    *(template for templates in AMBIGUOUS_FORMATS.values() for template in templates),
)


def generate_synthetic_examples(
    spark: SparkSession, n_sentences: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences with ``doc_id``, ``text`` and ground-truth ``spans``. About half are hard negatives."""
    rng = random.Random(seed)
    texts, spans = zip(
        *(_generate_sentence(rng) for _ in range(n_sentences)), strict=True
    )
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    columns = {
        "doc_id": range(n_sentences),
        "text": texts,
        "spans": pa.array(spans, pa.list_(span_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def _generate_sentence(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice(PII_KINDS) if rng.random() < 0.5 else None
    has_keyword = rng.random() < 0.5
    formats = PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS) + (
        AMBIGUOUS_FORMATS.get(kind, ()) if has_keyword else ()
    )
    context = (
        rng.choice(CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS))
        + _fill_template(rng.choice((" ", ": ", " W ")), rng)
        if has_keyword
        else ""
    )
    prefix = _fill_template("W " * rng.randrange(4), rng) + context
    value = _fill_template(rng.choice(formats), rng)
    suffix = _fill_template(
        rng.choice(("", ".", ", W", " W W", "\nW", " N/N" if kind == "card" else " W")),
        rng,
    )
    return prefix + value + suffix, (
        [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "x": lambda: f"{rng.randrange(16):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
        "B": lambda: str(rng.randrange(256)),
        "N": lambda: f"{rng.randint(1, 12):02}",
    }
    text = "".join(
        generators[char]() if char in generators else char for char in template
    )
    digits = "".join(filter(str.isdigit, text))
    return (
        text.replace(
            "L", next(digit for digit in string.digits if passes_luhn(digits + digit))
        )
        if "L" in text
        else text
    )

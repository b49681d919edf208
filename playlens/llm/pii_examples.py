"""Generate training data for the PII detector when no hand-labelled data is available.

Synthetic PII values and hard negatives are inserted into passages sampled from the corpus.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm import pii_spans
from playlens.llm.sampling import bounded_sample
from playlens.llm.texts import text_or_empty

SPAN_TYPE = "struct<kind: string, start: long, end: long>"

# Each template placeholder expands to a random character from its set; ~ expands to a word.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "2345678",
    "^": string.ascii_uppercase + string.digits,
    "&": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}
# Templates whose format alone identifies the PII kind. Card and IBAN check digits are set later.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("~@~.com", "~.~##@~.~.org", "~é~@~.fr", "~ @ ~.net", "~ [at] ~ [dot] com"),
        *("~(at)~.de", "~.~[at]~.org", "~ at ~ dot com", "~ AT ~ DOT edu"),
    ),
    "ip": (
        *("1##.%#.#.1##", "%#.1##.%#.#", "1##[.]%#[.]1##[.]%", "%#.1##.%#[.]%#"),
        *("fe80::&&&&:&&&&:&&&:&&&&", "2&&&" + ":&&&&" * 7),
        *(
            "2&&&" + ":&&&" * num_groups + suffix
            for num_groups in range(1, 6)
            for suffix in ("::#", "::&&&&")
        ),
    ),
    "card": (
        "4" + "#" * 15,
        "%" + "#" * 15,
        "5### #### #### ####",
        "4###-####-####-####",
    )
    + ("4###.####.####.####", "37## ###### #####"),
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
            "0% ## ## ## ##",
        ),
        *("0%# #### ####", "0%##/#######", "+1 (%##) %##-####", "+%# %## ### ####"),
    ),
    "ssn": ("1##-##-####", "4##-##-####", "5##-##-####"),
    "iban": ("DE00" + "#" * 18, "ES00" + " ####" * 5, "GB00 ^^^^ #### #### #### ##"),
    "secret": (
        "AKIA" + "^" * 16,
        "ASIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 40,
    ),
}
# Templates that count as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## ### ###", "0%########"),
    "ssn": ("1########", "4## ## ####"),
    "secret": (
        "#" + "&" * 39,
        "#" + "&" * 31,
        "#" + "*" * 23,
        "*" * 14,
        "*" * 9,
        "~~##!",
        "~~~",
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "19##-0%-1#",
        "20##-1#-0% 1#:%#:%#",
        "1#.0%.20##",
        "0%/1#/19##",
        "19##-20##",
        "1#:%#:%#",
    ),
    *(
        "%.#.#.#.#",
        "%.##.####",
        "%##.3##.9##.#",
        "978-#-###-#####-#",
        "% ### ### ###",
        "%.######",
    ),
    *(
        "%#.#####, %#.#####",
        "%# %## %# %### %#",
        "19## 19## 20## 20##",
        "%## %## %## %## %##",
    ),
    *("% # # # # # # # # #", "%# %# %# %# %# %#", "%#.# %#.# %#.# %#.#", "%####-####"),
    *(
        "%" + "#" * 6,
        "%" + "#" * 11,
        "&&" + ":&&" * 5,
        "&&&&&&&&-&&&&-4&&&-&&&&-" + "&" * 12,
    ),
    *(
        "~ at ~.com",
        "https://~.org/~/####",
        "~_~_~_20##",
        "~: ~~",
        "~=~~#",
        "AB## #### #### ##",
    ),
)
_KEYWORD_SEPARATORS = (" ", ": ", " is ", " no. ", " number ", "=")
_ASSIGNMENT_SEPARATORS = ("=", ": ", " = ", ' = "', '": "', "='")


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    choices = _PLACEHOLDER_CHARS | {"~": words}
    return "".join(
        rng.choice(choices[char]) if char in choices else char for char in template
    )


def _set_check_digits(kind: str, value: str, valid: bool = True) -> str:
    """Return ``value`` with valid or deliberately invalid check digits, if its kind has any."""
    if kind == "iban":
        check_digits = (
            98 - pii_spans.iban_remainder(value.replace(" ", "")) - (not valid)
        )
        return f"{value[:2]}{check_digits:02}{value[4:]}"
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        candidate_digits = (
            d for d in string.digits if pii_spans.passes_luhn(payload + d) == valid
        )
        return value[:-1] + next(candidate_digits)
    return value


def _generate_synthetic_value(
    words: list[str], rng: random.Random
) -> tuple[str, str, str | None]:
    """Return a context prefix, a synthetic value and its PII kind (None for a non-PII value)."""
    category = rng.choices(
        ["telling", "cued", "uncued", "broken", "harmless"], [8, 3, 3, 2, 5]
    )[0]
    templates = (
        _AMBIGUOUS_TEMPLATES
        if category in ("cued", "uncued")
        else _UNAMBIGUOUS_TEMPLATES
    )
    kind = rng.choice(
        ["card", "card", "iban"] if category == "broken" else list(templates)
    )
    value = _fill_template(
        rng.choice(_NON_PII_TEMPLATES if category == "harmless" else templates[kind]),
        words,
        rng,
    )
    if category in ("telling", "broken"):
        value = _set_check_digits(kind, value, category == "telling")
    is_pii = category in ("telling", "cued")
    prefix = ""
    if category == "cued" or rng.random() < 0.4:
        keyword = rng.choice(
            pii_spans.CONTEXT_KEYWORDS[kind] if is_pii else pii_spans.NON_PII_KEYWORDS
        )
        prefix = keyword + rng.choice(
            _ASSIGNMENT_SEPARATORS if kind == "secret" else _KEYWORD_SEPARATORS
        )
    return prefix, value, kind if is_pii else None


def generate_synthetic_example(passage: str, seed: int) -> dict:
    """Mix synthetic values with a passage's alphabetic words; return ``text`` and PII ``spans``."""
    rng = random.Random(seed)
    words = [word for word in passage.split() if word.isalpha()] or ["text"]
    template_words = [
        word.lower() for word in words if word.isascii() and 2 <= len(word) <= 12
    ] or ["name"]
    text, spans = "", []
    for _ in range(3):
        start, num_words = rng.randrange(len(words)), rng.choice(
            [0, 1, 3, 8, 8, 12, 12, 12]
        )
        prefix, value, kind = _generate_synthetic_value(template_words, rng)
        text += (
            "".join(f"{word} " for word in (words * 12)[start : start + num_words])
            + prefix
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
        text += value + closing_quote + rng.choice([" ", " ", ", ", ". ", "\n"])
    return {"text": text, "spans": spans}


def generate_synthetic_examples(docs: DataFrame, count: int = 4_000) -> DataFrame:
    """Generate ``count`` to ``2 * count`` rows of ``text`` and ``spans`` from up to ``count`` texts."""
    text = text_or_empty()
    start = F.pmod(
        F.xxhash64("doc_id"), F.greatest(F.length(text) - 300, F.lit(1))
    ).cast("int")
    passages = docs.select(
        "doc_id", text.substr(start + 1, F.lit(300)).alias("passage")
    )
    num_repeats = -(-count // min(max(docs.count(), 1), count))
    seeded_passages = (
        bounded_sample(passages, count, "doc_id", "passage")
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(num_repeats))))
        .select("passage", F.xxhash64("doc_id", "passage", "repeat").alias("seed"))
    )
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})

    def generate_batches(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_synthetic_example(**row) for row in batch.to_pylist()], schema
            )

    return seeded_passages.mapInArrow(
        generate_batches, f"text string, spans array<{SPAN_TYPE}>"
    )

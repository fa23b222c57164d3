"""Synthetic PII training data for unannotated corpora, built by inserting generated values into corpus text."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    char,
    col,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    lower,
    ltrim,
    pmod,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from tillwatch.llm.columns import DOC_ID, LABEL, TEXT, seeded_uniform, sanitized_text
from tillwatch.llm.pii.arrays import let
from tillwatch.llm.pii.candidates import IMPERSONAL_CUES, PERSONAL_CUES, luhn_sum
from tillwatch.llm.sampling import sample_per_class

# Template placeholders: # is a digit, N a digit from 2 to 9, % a number up to 255, ~ a letter,
# ^ a hex digit and a trailing L the Luhn check digit.
PII_TEMPLATES = {
    "email": (
        "~~~~.~~@~~~~~.com",
        "~~~~~ [at] ~~~~ [dot] org",
        "~~~##(at)~~~~~.net",
        "~~~~ at ~~~~~~ dot com",
        "~~~~~~ @ ~~~~.de",
        "~~~.~~~~ AT ~~~ DOT co DOT uk",
    ),
    "ip": (
        "%.%.%.%",
        "%[.]%[.]%[.]%",
        "%.%.%[.]%",
        "% dot % dot % dot %",
        "2001:db8::^^^^:^^^",
        "2a0#:^^^^:^^^^:^^^:^^^^:^^:^^^^:^^^^",
    ),
    "card": (
        "4##############L",
        "5##############L",
        "4### #### #### ###L",
        "5###-####-####-###L",
        "4###.####.####.###L",
        "37## ###### ####L",
        "4###########L",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "+4# N# #### ####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N##/#######",
        "004# N# #######",
    ),
}
# Templates that count as PII only when preceded by a personal cue.
AMBIGUOUS_TEMPLATES = {
    "card": ("4### #### #### ####",),
    "phone": ("N##N######", "N## N## ####"),
}
NON_PII_TEMPLATES = (
    "#.#.N##N.#",
    "1#.#.1####.###",
    "20##-0N-1#",
    "0N.0N.20##",
    "0N/1#/19##",
    "1#:N#:0#",
    "^^:^^:^^:^^:^^:^^",
    "978##########",
    "978-#-##-######-#",
    "1#########",
    "1############",
    "9###############",
    "####-####",
    "N ### ###",
    "0#.##",
    "+N#.#",
    "19## 20##",
    "##",
    "#####",
    "^^a##########f^^^",
    "^^^c##############e^",
    "~~=N#########b^^",
    "1### 1### 1### 2###",
    "N @ #.##",
    "~~~~~ @ N#.##",
    "^^^^::^^::^^^^",
)

_CONTEXT_CHARACTERS = 60


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, max_contexts: int = 500, seed: int = 0
) -> DataFrame:
    """Generate `count` short texts, each annotated with the `spans` of its inserted PII.

    Each text has one value or two adjacent values, optionally preceded by a cue. The surrounding
    context is sampled from up to `max_contexts` documents, with digits and at signs removed.
    """

    def random_choice(salt: str, options: list, element_type: str) -> Column:
        index = pmod(xxhash64(lit(seed), lit(salt), "id"), len(options))
        return from_json(lit(json.dumps(options)), f"array<{element_type}>")[index]

    cases = _template_cases()
    case_type = "struct<kind: string, layout: string, cues: array<string>>"
    optional_cue_cases = [case for case in cases if "" in case["cues"]]
    contexts = _sample_contexts(docs, max_contexts, seed)
    sampled_df = docs.sparkSession.range(count).select(
        "id",
        random_choice("first", cases, case_type).alias("first"),
        when(
            seeded_uniform(seed, lit("paired"), "id") < 0.25,
            random_choice("second", optional_cue_cases, case_type),
        ).alias("second"),
        random_choice("before", contexts, "string").alias("before"),
        random_choice("after", contexts, "string").alias("after"),
    )
    cue = col("first.cues")[pmod(xxhash64(lit(seed), "id"), size("first.cues"))]
    separator = when(
        cue != "",
        random_choice("link", [" ", ": ", " no. ", " is ", " us on "], "string"),
    ).otherwise("")
    filled_df = sampled_df.select(
        concat(ltrim(concat("before", lit(" "))), cue, separator).alias("opening"),
        col("first.kind").alias("first_kind"),
        col("second.kind").alias("second_kind"),
        _fill_template(col("first.layout"), seed).alias("first"),
        _fill_template(col("second.layout"), seed + 1).alias("second"),
        concat(random_choice("end", [" ", ". ", ", ", "\n"], "string"), "after").alias(
            "closing"
        ),
    )

    def build_span(name: str, start: Column) -> Column:
        end = start + length(name)
        return struct(
            col(f"{name}_kind").alias("kind"), start.alias("start"), end.alias("end")
        )

    spans = array(
        build_span("first", length("opening")),
        build_span("second", length("opening") + length("first") + 1),
    )
    return filled_df.select(
        concat("opening", concat_ws(" ", "first", "second"), "closing").alias(TEXT),
        F.filter(spans, lambda span: span["kind"].isNotNull()).alias("spans"),
    )


def _template_cases() -> list[dict]:
    """List each template with its kind (None for non-PII) and the cues that may precede it."""
    personal = list(PERSONAL_CUES)
    impersonal = list(IMPERSONAL_CUES)
    no_cue = [""] * len(personal)
    cases = [
        (None, template, impersonal + no_cue + personal[:4])
        for template in NON_PII_TEMPLATES
    ]
    for kind, templates in PII_TEMPLATES.items():
        cases += [(kind, template, personal + no_cue) for template in templates]
    for kind, templates in AMBIGUOUS_TEMPLATES.items():
        cases += [
            case
            for template in templates
            for case in (
                (kind, template, personal),
                (None, template, impersonal + no_cue),
            )
        ]
    cases.append((None, "N##-N##-####", impersonal))
    return [dict(zip(("kind", "layout", "cues"), case)) for case in cases]


def _sample_contexts(docs: DataFrame, limit: int, seed: int) -> list[str]:
    sampled_ids_df = sample_per_class(
        docs.select(DOC_ID, lit(0).alias(LABEL)), seeded_uniform(seed, DOC_ID), limit
    )
    texts_df = (
        docs.select(DOC_ID, TEXT)
        .join(broadcast(sampled_ids_df), DOC_ID)
        .select(sanitized_text().alias(TEXT))
    )
    start = (seeded_uniform(seed, TEXT) * length(TEXT)).cast("int") + 1
    context = trim(
        regexp_replace(substring(TEXT, start, _CONTEXT_CHARACTERS), "[0-9@]", "")
    ).alias("prose")
    return [
        "",
        *(
            row.prose
            for row in texts_df.select(context).orderBy("prose").limit(limit).collect()
        ),
    ]


def _fill_template(template: Column, seed: int) -> Column:
    def fill_placeholder(symbol: Column, position: Column) -> Column:
        random_int = pmod(xxhash64(lit(seed), "id", position), 2**30)
        return (
            when(symbol == "#", (random_int % 10).cast("string"))
            .when(symbol == "N", (2 + random_int % 8).cast("string"))
            .when(symbol == "%", (random_int % 256).cast("string"))
            .when(symbol == "~", char(ord("a") + random_int % 26))
            .when(symbol == "^", lower(F.hex(random_int % 16)))
            .otherwise(symbol)
        )

    def fill_check_digit(value: Column) -> Column:
        check_digit = pmod(
            -luhn_sum(concat(regexp_replace(value, r"\D", ""), lit("0"))), 10
        )
        return regexp_replace(value, lit("L$"), check_digit.cast("string"))

    return let(
        array_join(transform(split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )

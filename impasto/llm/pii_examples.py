"""Synthetic sentences with labelled PII spans, for training when no annotated data is available."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from impasto.llm.spans import literal

# Value templates, where # is a digit, ~ is a hexadecimal digit and ? is a letter.
# These are PII by default, unless the preceding context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "?????[at]?????.com",
        "???.???? (at) ?????? (dot) org",
        "?????? at ????? dot net",
        "????##@????.de",
    ],
    "ip": [
        "2###:~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "fe80::~~~~:~~~:~~~~",
        "2###:~~~~::~~~~:~~~",
        "1##.##.1##.##",
    ],
    "card": [
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### ### ####",
        "+1 (###) ###-####",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR## #### #### #### #### #### ###",
        "ES######################",
    ],
}
# These are PII only when the preceding context indicates it.
_AMBIGUOUS_TEMPLATES = {
    "card": ["4###############", "5###############"],
    "phone": ["##########", "0## #######", "### ### ###", "0###/######", "###-####"],
    "national_id": ["#########", "### ## ####"],
    "birth_date": ["1#.0#.19##", "19##-0#-2#", "0#/1#/19##", "2#/#/200#"],
}
# These are never PII.
_NON_PII_TEMPLATES = [
    "#.##.#",
    "#.#.####.###",
    "1#:##:##",
    "978-#-###-#####-#",
    "19##-20##",
    "######.##",
    "## ### ###",
]
_NON_PII_TEMPLATES += [
    "## ## ## ## ## ##",
    "AB##########",
    "######",
    "20## 20## 20##",
    "16###########",
    "###.##.9##.7##",
]

_PII_PREFIXES = {
    "email": ["Write to ", "E-mail: ", "contact "],
    "ip": ["client address ", "from IP ", "host "],
    "card": ["Card number: ", "my Visa is ", "carte ", "tarjeta "],
    "phone": ["Call me on ", "Tel. ", "phone: ", "Telefon ", "mobile "],
    "national_id": ["SSN ", "social security number: ", "tax id "],
    "iban": ["IBAN: ", "to the account ", "Konto "],
    "birth_date": ["born on ", "Date of birth: ", "DOB ", "geboren am "],
}
_NEUTRAL_PREFIXES = ["", "and then ", "It was ", "see\n", "de la ", "und ("]
_NON_PII_PREFIXES = [
    "Order ",
    "invoice no. ",
    "version ",
    "ISBN ",
    "serial ",
    "total $",
    "Ref #",
    "updated ",
    "tracking: ",
]
_SUFFIXES = ["", ".", " and so on", ", thank you", "\nThe next", ") was"]


def _array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def _random_choice_sql(choices_sql: str, salt: int) -> str:
    return f"{choices_sql}[int(pmod(xxhash64(id, {salt}), size({choices_sql})))]"


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate `n_rows` single-value sentences as `text` and ground-truth `spans`, deterministically per `seed`."""
    ambiguous = [
        template
        for templates in _AMBIGUOUS_TEMPLATES.values()
        for template in templates
    ]
    template_groups = [
        *(
            (kind, templates, _PII_PREFIXES[kind] + _NEUTRAL_PREFIXES)
            for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
        ),
        *(
            (kind, templates, _PII_PREFIXES[kind])
            for kind, templates in _AMBIGUOUS_TEMPLATES.items()
        ),
        *(
            ("", templates, prefixes)
            for templates in (ambiguous, _NON_PII_TEMPLATES)
            for prefixes in (_NEUTRAL_PREFIXES, _NON_PII_PREFIXES)
        ),
        (
            "",
            _UNAMBIGUOUS_TEMPLATES["phone"][1:3]
            + _UNAMBIGUOUS_TEMPLATES["national_id"],
            _NON_PII_PREFIXES,
        ),
    ]
    structs = (
        f"named_struct('kind', '{kind}', 'shapes', {_array_sql(templates)}, 'leads', {_array_sql(prefixes)})"
        for kind, templates, prefixes in template_groups
    )
    char_sql = """CASE mark WHEN '#' THEN string(pmod(xxhash64(i, id), 10))
        WHEN '?' THEN chr(97 + pmod(xxhash64(i, id), 26))
        WHEN '~' THEN lower(hex(pmod(xxhash64(i, id), 16))) ELSE mark END"""
    span_sql = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead) + length(value))"
    return (
        spark.range(seed << 32, (seed << 32) + n_rows)
        .selectExpr("id", f"array({', '.join(structs)}) AS families")
        .selectExpr("id", f"{_random_choice_sql('families', 1)} AS family")
        .selectExpr(
            "family.kind",
            f"{_random_choice_sql('family.leads', 2)} AS lead",
            f"array_join(transform(split({_random_choice_sql('family.shapes', 3)}, ''), (mark, i) -> {char_sql}), '') AS value",
            f"{_random_choice_sql(_array_sql(_SUFFIXES), 4)} AS tail",
        )
        .selectExpr(
            "concat(lead, value, tail) AS text",
            f"if(kind = '', array(), array({span_sql})) AS spans",
        )
    )

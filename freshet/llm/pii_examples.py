"""Labelled training data for the default PII tagger. All names, numbers and keys are synthetic.

The tagger's only features are word shapes and a few cue words, so templates filled with random characters suffice.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# < and > delimit the PII span. # is a digit, and a letter in braces is a key of _PLACEHOLDER_GENERATORS.
PII_TEMPLATES = {
    "email": (
        "<{w}@{w}.com>",
        "<{w}.{w}@{w}.{w}.org>",
        "<{w}.##@{w}#.{w}.com>",
        "<{w}_{w}##@{w}.{w}>",
        "<{w} [at] {w} [dot] com>",
        "<{w}.{w}(at){w}(dot)org>",
        "<{w} at {w} dot com>",
    ),
    "ip": ("<{b}.{b}.{b}.{b}>", "<{b}.{b}.{b}.{b}>:####"),
    "card": (
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<#### ###### #####>",
        "card: <###############>",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "<+#-###-###-####>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "tel: <#### ######>",
        "call <### ### ####>",
        "phone <##########>",
    ),
    "name": (
        "Mr. <{W} {W}>",
        "Dr. <{W}>",
        "Mrs <{W} {W}>",
        "my name is <{W} {W}>",
        "Name: <{W} {W}>",
        "Dear <{W} {W}>,",
        "Regards, <{W} {W}>",
    ),
    "secret": (
        'token = "<{h}>"',
        "api_key=<{k}>",
        "secret: '<{k}>'",
        "password: <{p}>",
        "Bearer <{k}>",
        '"key": "<{h}>"',
    ),
    "ssn": ("<###-##-####>", "SSN: <### ## ####>"),
}
# Hard negatives: strings that resemble PII but are not.
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "########",
    "#.#",
    "#.#.",
    "#.##.#",
    "v#.#.#",
    "version #.#.#.#",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "####-####",
    "###-###",
    "(####)",
    "(###)",
    "[##]",
    "##%",
    "$###.##",
    "#,###,###",
    "###.###",
    "+#",
    "+##.#",
    "# + ## = ##",
    "#### ####",
    "## ## ##",
    "### ###",
    "order ##########",
    "ISBN ###-#-##-######-#",
    "commit {h}",
    "checksum: {h}",
    "{h}",
    "{k}",
    "{w}#",
    "{w}##",
    "{p}",
    "https://{w}.{w}.com/{w}/####",
    "www.{w}.org",
    "{w}.{w}",
    "{w}_{w}",
    "{w}-{w}",
    "{w}'s",
    "@{w}",
    "({w})",
    "[{w}]",
    '{w} = "{w}"',
    "{w}={w}",
    "{W}: {W}",
    "{W} {W}",
    "{W} {W} {W}",
    "{W} {W} {W} {W},",
    "at {w}",
    "at {W} {W}",
    "at ##:##",
    "at at",
    "dot",
    "net",
    "key {w}",
    "the key is {w}",
    "token",
    "secret.",
    "password",
    "name {w}",
    "name.",
    "name is {w}",
    "dear {w}",
    "call {w}",
    "card",
    "phone",
    "signed {w}",
    "ms",
    "{w} & {w}",
    "{w}?",
    "{w};",
)
# Word separators: mostly spaces, occasionally delimiters typical of tables and spam.
_SEPARATORS = (
    *[" "] * 20,
    " | ",
    "!! ",
    "*** ",
    "%%% ",
    "### ",
    "$$$ ",
    "&&& ",
    " - ",
    "; ",
)


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(string.digits),
    "{b}": lambda rng: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
    "{w}": lambda rng: _random_string(rng, string.ascii_lowercase, 4, 9),
    "{W}": lambda rng: _random_string(rng, string.ascii_lowercase, 4, 9).title(),
    "{h}": lambda rng: _random_string(rng, "0123456789abcdef", 32, 40),
    "{k}": lambda rng: _random_string(rng, string.ascii_letters + string.digits, 24, 40)
    + "7",
    "{p}": lambda rng: _random_string(rng, string.ascii_letters, 6, 10)
    + _random_string(rng, string.digits, 2, 3),
}
_PLACEHOLDER_PATTERN = re.compile("|".join(map(re.escape, _PLACEHOLDER_GENERATORS)))


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` for ``train_tagger``. About half contain PII."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)])
    )


def _generate_example(rng: random.Random) -> dict:
    def fill_template(template: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: _PLACEHOLDER_GENERATORS[match[0]](rng), template
        )

    def generate_context_words() -> list[str]:
        templates = rng.choices(
            ("{w}", "{w},", "{w}. {W}", "{W}. {W}", "at"),
            (12, 2, 3, 1, 1),
            k=rng.randint(0, 4),
        )
        return fill_template(" ".join(templates)).split()

    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in PII_TEMPLATES.items()
            for template in templates
        ]
    )
    if rng.random() < 0.5:
        template = rng.choice(HARD_NEGATIVE_TEMPLATES) + "<>"
    snippet = fill_template(template) + rng.choice(("", "", "", ".", ","))
    annotated = rng.choice(_SEPARATORS).join(
        [*generate_context_words(), snippet, *generate_context_words()]
    )
    prefix, entity, suffix = re.split(
        "[<>]", annotated.upper() if rng.random() < 0.08 else annotated
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + entity)}]
        if entity
        else []
    )
    return {"text": prefix + entity + suffix, "spans": spans}

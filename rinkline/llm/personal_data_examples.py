"""Labelled training data for the default personal data (PII) tagger. All values are synthetic.

In a template, # is a digit, & an uppercase letter, ^ a Base32 character, ~ a hexadecimal digit, ? any letter or digit,
{w} a word and {W} a capitalised word. Any other name in braces is sampled from `PLACEHOLDER_VALUES`. ! is a valid Luhn
check digit and ¡ an invalid one. < and > delimit the PII span; without them, the span is the whole template.
"""

import random
import re
import string

from rinkline.llm import token_classes
from rinkline.llm.span_tagger import Example, Span

NUM_SYNTHETIC_EXAMPLES = 2_000

PLACEHOLDER_VALUES = {
    "{given}": token_classes.GIVEN_NAMES,
    "{title}": token_classes.TITLES,
    "{opener}": token_classes.PLACE_PREFIXES,
    "{ending}": token_classes.PLACE_SUFFIXES,
    "{phone}": token_classes.PHONE_WORDS,
    "{card}": token_classes.CARD_WORDS,
    "{serial}": token_classes.SERIAL_WORDS,
    "{mark}": string.punctuation + "‘’“”«»–—…",
    "{is}": (
        " ",
        " ",
        ": ",
        ". ",
        " is ",
        " number ",
        " number is ",
        " me on ",
        " us at ",
        " was ",
    ),
}

PII_TEMPLATES = {
    "email": (
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}.##@{w}#.{w}.com",
        "{W}_{W}##@{w}.co.uk",
        "{w}.##@{w}.{w}.net",
        "{w} [at] {w} [dot] com",
        "{w}.{w} [at] {w} [dot] org",
        "{w}(at){w}.net",
    ),
    "ip": (
        "1##.1##.#.##",
        "##.##.##.##",
        "##.1##.##.1##",
        "20#.##.1##.#",
        "#.##.1##.##",
        "1##.#.##.1##",
        "2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "#" * 15 + "!",
        "4" + "#" * 14 + "!",
        "37" + "#" * 12 + "!",
        "#### #### #### ###!",
        "####-####-####-###!",
        "{card}{is}<" + "#" * 15 + "¡>",
        "{card} <" + "#" * 15 + "¡>",
        "{card}{is}<#### #### #### ###¡>",
    ),
    "phone": (
        "+1 (###) 555-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "+## ### #######",
        "0# ## ## ## ##",
        "0## #### ####",
        "0### ### ####",
        "07### ######",
        "(0#) #### ####",
        "{phone}{is}<0### ######>",
        "{phone}{is}<##########>",
        "{phone}{is}<### ### ####>",
        "{phone}{is}<###-####>",
        "{phone}{is}<0## ########>",
        "{phone}{is}<### ### ###>",
    ),
    "account": (
        "###-##-####",
        "SSN <###-##-####>",
        "DE" + "#" * 20,
        "IBAN <GB## ^^^^ #### #### #### ##>",
    ),
    "secret": (
        'token = "<' + "~" * 40 + '>"',
        'api_key = "<' + "?" * 32 + '>"',
        "secret: <" + "?" * 24 + ">",
        "password=<" + "~" * 18 + ">",
        "password: <{W}##?#>",
        "password=<" + "?" * 9 + "#>",
        "AKIA" + "^" * 16,
        "AKIA" + "&" * 16,
        "Bearer <" + "?" * 36 + ">",
    ),
    "name": (
        "{title}. <{W} {W}>",
        "{title} <{W} {W}>",
        "{title}. <{W}>",
        "{title} <{W}>",
        "{title}. <{given} {W}>",
        "my name is <{W} {W}>",
        "Name: <{W} {W}>",
        "Dear <{W} {W}>,",
        "Dear <{given}>,",
        "Dear {title} <{W}>,",
        "{given} {W}",
        "{w} <{given} {W}>",
        "by <{given} {W}>",
        "{given} &. {W}",
        "{given} {W}-{W}",
        "{given} {given}",
    ),
}
_KIND_TEMPLATE_PAIRS = [
    (kind, template)
    for kind, templates in PII_TEMPLATES.items()
    for template in templates
]

# Hard negatives: strings that resemble PII but are not.
NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "#.#",
    "#.#.",
    "#.",
    "v#.##.#",
    "version #.#.#",
    "$#,###.##",
    "##%",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:##",
    "1#:##:##",
    "19##-20##",
    "pp. ##-###",
    "(20##)",
    "[##]",
    "#,###,###",
    "19## 19## 20##",
    "## ## ##",
    "{w} = ##",
    '{w} = "{w}"',
    "{w}={w}",
    "{w}: {w}",
    "{w}_{w}",
    "{w}#",
    "www.{w}.com",
    "https://{w}.org/{w}/###",
    "{w}.txt",
    "@{w}",
    "^^-^^ #.#",
    "{W} {W}",
    "{W} {W} {W},",
    "(c) {W}",
    "is {W} {w}",
    "by {W} {w}",
    "{w}. {W}",
    "{W}. {W}.",
    "{W}-{W}: {W}",
    "{w}{w}{w}{w}",
    "{W}{w}{w}{w}",
    "{W}. {W} {W}",
    "{w}. {W} {W}",
    "In. {W} {W}",
    "To. {W} {W}",
    "The. {W} {W}",
    "{W}: {W} {W}",
    "is {W} {W}",
    "by {W} {W}",
    '"{w}"',
    '"{W}{W}"',
    '{w} "{W}{W}{W}"',
    '{w}="{W}"',
    '{w} = "+"',
    "{w}: ...",
    "{w}({w})",
    "{w}({w}) [{w}]",
    "{w} [{w} [{w}]]",
    "[{w}][{w}]",
    "{w} = [[{w}]]",
    "{w} at {w}",
    "#" * 15 + "¡",
    "{w} " + "#" * 15 + "¡",
    "#" * 12 + "¡",
    "#### #### #### ###¡",
    "####-####-####-###¡",
    "#" * 10,
    "{W} " + "#" * 15 + "¡",
    "4" + "#" * 14 + "¡",
    "37" + "#" * 12 + "¡",
    "{w}. {W} " + "#" * 15 + "¡",
    "{serial}{is}" + "#" * 15 + "¡",
    "{serial}{is}##########",
    "{serial}{is}###-####",
    "{serial}{is}978-#-##-######-¡",
    "1# 2# ## ## ##",
    "{w} 3# ## ## ## ##",
    "{serial}{is}7# ## ## ## ##",
    "1## ### ###",
    "# ### ###",
    "# ## # ## ##",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "{phone} {w}",
    "{phone}{is}##",
    "{card} {w}",
    "{card}{is}##",
    "{mark}",
    "{mark}{mark}",
    "{mark}{w}{mark}",
    "{w}{mark}{w}",
    '"{mark}"',
    '{w} = "{mark}"',
    "{w}={mark}{w}{mark}",
    "{w}: {mark}{W}{mark}",
    "{w} {mark} #",
    "{w} + #",
    "{w}.{w}.{w}",
    "&#",
    "&&&#: &#",
    "{w}{mark}{mark}{mark}",
    "{opener} {W}",
    "signed by {opener} {W}",
    "by {W} {ending}",
    "{opener} {given}",
    "{opener} {given} {W}",
    "{given} {ending}",
    "{given} {W} {ending}",
    "the {given} {W} {ending}",
    "{title} {w}",
    "miss {w}",
    "## ms. {W}",
)
BRACKETS = ("()", "()", "[]", "<>", '""', "''")
COMMON_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "in",
    "is",
    "at",
    "by",
    "a",
    "for",
    "my",
    "name",
    "de",
    "la",
    "der",
    "und",
)
# Words that often precede or appear within PII, but should not be tagged when a text merely repeats them.
CUE_WORDS = ("at", "dot", "com", "org", "net", "name", "mr", "mrs", "ms", "dr")


def generate_synthetic_examples(
    num_rows: int = NUM_SYNTHETIC_EXAMPLES, seed: int = 0
) -> list[Example]:
    """Generate lines of random words mixed with PII and hard negatives. Some are uppercased or have punctuation noise."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(num_rows)]


def _generate_example(rng: random.Random) -> Example:
    text = ""
    spans = []
    add_noise = rng.random() < 0.15
    for _ in range(rng.randint(1, 16)):
        sample = rng.random()
        if sample < 0.13:
            kind, template = rng.choice(_KIND_TEMPLATE_PAIRS)
            parts = re.split("[<>]", _fill_template(template, rng))
            prefix, value, suffix = parts if len(parts) == 3 else ("", *parts, "")
            opening, closing = rng.choice(BRACKETS) if rng.random() < 0.15 else ("", "")
            prefix = opening + prefix
            suffix = suffix + closing
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        elif sample < 0.33:
            text += _fill_template(rng.choice(NON_PII_TEMPLATES), rng)
        elif sample < 0.34:
            word = rng.choice(CUE_WORDS)
            text += " ".join(
                [rng.choice([word, word.capitalize()])] * rng.randint(2, 20)
            )
        else:
            word = rng.choice(COMMON_WORDS) if sample < 0.55 else _random_word(rng)
            text += word.capitalize() if not text or text.endswith(". ") else word
        text += rng.choices(["", ",", "."], [8, 1, 1])[0]
        text += (
            rng.choice(["", " "]) + rng.choice("!#$%&*|") * rng.randint(1, 3) + " "
            if add_noise
            else " "
        )
    return (text.upper() if rng.random() < 0.1 else text).rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    choices = PLACEHOLDER_VALUES | {
        "#": string.digits,
        "&": string.ascii_uppercase,
        "^": string.ascii_uppercase + "234567",
        "~": string.digits + "abcdef",
        "?": string.ascii_letters + string.digits,
    }

    def fill_placeholder(match: re.Match) -> str:
        if match[0] in choices:
            return rng.choice(choices[match[0]])
        return (
            _random_word(rng).capitalize() if match[0] == "{W}" else _random_word(rng)
        )

    def fill_check_digit(match: re.Match) -> str:
        error = rng.randint(1, 9) if match[2] == "¡" else 0
        return (
            f"{match[1]}{(error - token_classes.luhn_remainder(match[1] + '0')) % 10}"
        )

    return re.sub(
        r"([0-9 -]+)([!¡])",
        fill_check_digit,
        re.sub(r"[#&^~?]|\{\w+\}", fill_placeholder, template),
    )


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=round(rng.triangular(1, 13, 4)))
    )

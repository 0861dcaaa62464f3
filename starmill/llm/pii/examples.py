"""Generate labelled training examples without real PII by inserting synthetic values into ordinary texts.

A value is identified once, by a cue or by its pattern, and may then repeat in a neutral context, which trains the
skip edges. Hard negatives have the same format and repeat in the same way, but never appear with a cue.
Each example also contains a lowercase name or secret, so that cues are learned for plain tokens too.
"""

import random
import re
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, cycle, islice

from starmill.llm.pii.patterns import Span, find_patterns, is_valid_card_number

Example = tuple[str, Sequence[Span]]

# Cue phrases for each PII kind in English, German, French and Spanish. A bare placeholder is for pattern matches.
CUE_TEMPLATES = {
    "name": (
        "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Dear {},|my name is {}|name: {}|signed by {}|regards, {}"
        "|Herr {}|Frau {}|Monsieur {}|Madame {}|Señor {}|Señora {}"
    ).split("|"),
    "secret": 'token = "{}"|token: {}|password: {}|password = "{}"|api_key={}|secret = "{}"|Bearer {}'.split(
        "|"
    ),
    "phone": "+1 {}|+49 {}|phone: {}|Tel. {}|mobile {}|fax {}|Telefon {}|teléfono {}".split(
        "|"
    ),
    "card": "{}|card number {}|credit card {}".split("|"),
    "email": "{}|e-mail: {}".split("|"),
    "ip": ["{}"],
}
# Neutral contexts that do not indicate PII. Some are uninformative fragments of cues.
_NEGATIVE_TEMPLATES = (
    '{}|{}|{}|{},|({})|"{}"|.\n{}|. {}|! {}|, {}|in {}|by {}|by {}|is {}|is {}|order {}|number {}|commit {}|note: {}'
    '|id = "{}"|. Then {}|. But {}|. When {}'
).split("|")
_PHONE_FORMATS = (
    "000-000-0000",
    "(000) 000-0000",
    "000.000.0000",
    "000 0000000",
    "000-0000",
    "00000000",
)
_SAMPLED_KINDS = (
    "name",
    "name",
    "name",
    "name",
    "secret",
    "secret",
    "phone",
    "phone",
    "card",
    "email",
    "ip",
)


def generate_synthetic_examples(
    carriers: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples, cycling through the carrier texts that the synthetic values are inserted into.

    Pattern matches already in a carrier are labelled too. Carriers containing a cue are skipped, as they may hold
    unlabelled PII.
    """
    draw = random.Random(seed)
    cue_prefixes = {
        cue.partition("{}")[0].lower()
        for cues in CUE_TEMPLATES.values()
        for cue in cues
    } - {""}
    carriers = [
        text
        for text in carriers
        if not any(prefix in text.lower() for prefix in cue_prefixes)
    ]
    for carrier in islice(cycle(carriers or [""]), count):
        segments = [(word, "", None) for word in re.findall(r"\S+\s*", carrier + " ")]
        for phrase in chain(
            *(_generate_phrases(draw) for _ in range(5)),
            _generate_plain_phrases(draw, carrier),
        ):
            segments.insert(draw.randint(0, len(segments)), phrase)
        text, spans = "", []
        for template, value, kind in segments:
            before, _, after = template.partition("{}") if value else (template, "", "")
            if kind:
                spans.append(
                    Span(len(text) + len(before), len(text) + len(before + value), kind)
                )
            text += before + value + after
        yield text, [*spans, *find_patterns(text)]


def _generate_phrases(draw: random.Random) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(template, value, kind)`` for each mention of one synthetic entity. Negatives have kind ``None``."""
    kind = draw.choice(_SAMPLED_KINDS)
    value = _VALUE_GENERATORS[kind](draw)
    cue = draw.choice(CUE_TEMPLATES[kind])
    is_negative = not find_patterns(value) and (cue == "{}" or draw.random() < 0.45)
    label = None if is_negative else kind

    def append_word(template: str) -> str:
        """Append a random word. It is never capitalized after a name, where it would look like part of the name."""
        return f"{template} {_random_word(draw).title() if kind != 'name' and draw.random() < 0.3 else _random_word(draw)} "

    yield append_word(
        draw.choice(_NEGATIVE_TEMPLATES) if is_negative else cue
    ), value, label
    for _ in range(draw.choice((0, 0, 1, 1, 2, 3, 5))):
        variant = (
            draw.choice((value, value.split()[-1]))
            if kind in ("name", "phone")
            else value
        )
        variant = variant.upper() if kind == "name" and draw.random() < 0.1 else variant
        yield append_word(draw.choice(_NEGATIVE_TEMPLATES)), variant, label


def _generate_plain_phrases(
    draw: random.Random, carrier: str
) -> Iterator[tuple[str, str, str | None]]:
    """Yield a cued name or secret without capitals or digits, an optional repeat, and a negative of the same format."""
    kind, cue = draw.choice(
        [(kind, cue) for kind in ("name", "secret") for cue in CUE_TEMPLATES[kind]]
    )

    def generate_value() -> str:
        if kind == "name":
            return _VALUE_GENERATORS[kind](draw).lower()
        return "".join(_random_word(draw) for _ in range(draw.randint(1, 3)))

    def append_word(template: str) -> str:
        """Append optional punctuation and an ordinary word, the only signals of where a plain value ends."""
        return f"{template}{draw.choice(('', '', ',', '.'))} {draw.choice(carrier.lower().split() or [_random_word(draw)])} "

    value = generate_value()
    yield append_word(cue), value, kind
    if draw.random() < 0.5:
        yield append_word(draw.choice(_NEGATIVE_TEMPLATES)), value, kind
    yield append_word(draw.choice(_NEGATIVE_TEMPLATES)), generate_value(), None


def _random_word(draw: random.Random) -> str:
    syllables = (
        draw.choice("bdfghklmnprstvz") + draw.choice("aeiouaeiouéü") for _ in range(5)
    )
    return "".join(syllables)[: draw.randint(3, 10)]


def _random_digits(draw: random.Random, template: str) -> str:
    return "".join(
        draw.choice(string.digits) if char == "0" else char for char in template
    )


def _random_card_number(draw: random.Random) -> str:
    """Generate a card number. About half have an invalid check digit, to simulate typos."""
    payload = _random_digits(
        draw, draw.choice(("000000000000000", "0000-0000-0000-000"))
    )
    check_digit = next(
        digit
        for digit in string.digits
        if is_valid_card_number(payload.replace("-", "") + digit)
    )
    return payload + draw.choice((check_digit, draw.choice(string.digits)))


def _random_secret(draw: random.Random) -> str:
    alphabet = draw.choice(("0123456789abcdef", string.ascii_letters + string.digits))
    length = draw.choice((8, 10, 12, 16, 20, 24, 32, 40, 64))
    characters = [
        draw.choice("abcdef"),
        draw.choice(string.digits),
        *draw.choices(alphabet, k=length - 2),
    ]
    return "".join(draw.sample(characters, length))


_VALUE_GENERATORS: dict[str, Callable[[random.Random], str]] = {
    "name": lambda draw: " ".join(
        _random_word(draw).title() for _ in range(draw.choice((1, 2, 2)))
    ),
    "secret": _random_secret,
    "phone": lambda draw: _random_digits(draw, draw.choice(_PHONE_FORMATS)),
    "card": _random_card_number,
    "email": lambda draw: f"{_random_word(draw)}.{_random_word(draw)}@{_random_word(draw)}{draw.choice(('.example', '.example', ''))}",
    "ip": lambda draw: f"10.{draw.randrange(320)}.{draw.randrange(320)}.{draw.randrange(320)}",
}

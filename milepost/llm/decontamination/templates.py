"""Template tokenization that replaces numbers, names and units with typed placeholders.

"Ann walks 3.5 km" and "Joe Miller walks twelve miles" both become NAME walks NUMBER UNIT.
"""

from dataclasses import dataclass

import numpy as np

from milepost.llm.words import CharacterBuffer, WordTokens, mix64

WORD, NUMBER, NAME, UNIT, PRONOUN, _UNIT_SYMBOL, _OPENER = range(7)
PLACEHOLDERS = mix64(np.arange(PRONOUN + 1, dtype=np.uint64))

# English words by token type. A unit symbol counts as a unit only directly after a number. Openers
# often start a sentence, so they are not classified as names when capitalised.
LEXICON = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen half""",
    UNIT: """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches
        foot feet yard mile acre hectare gram kilogram ounce pound ton tonne liter litre cup pint
        gallon second minute hour day week month year cent dollar euro yen rupee percent degree""",
    _UNIT_SYMBOL: "mm cm m km ft yd mi mg g kg oz lb lbs ml l s min h hr mph kph usd eur gbp",
    PRONOUN: "he she they him her them his hers their",
    _OPENER: """a an the this that these those there it we you each every all some if when while
        after before then and but or so in on at for from to of by with as how what which who why
        where is are was were do does did can find calculate compute solve suppose let given""",
}


def _hash_lexicon() -> tuple[np.ndarray, np.ndarray]:
    word_types = {
        word: token_type
        for token_type, words in LEXICON.items()
        for word in words.split()
    }
    word_types |= {f"{unit}s": UNIT for unit in LEXICON[UNIT].split()}
    hashes = WordTokens(CharacterBuffer(list(word_types))).hashes
    order = np.argsort(hashes)
    return hashes[order], np.array(list(word_types.values()), np.uint8)[order]


_LEXICON_HASHES, _LEXICON_PARTS = _hash_lexicon()


@dataclass(frozen=True)
class Tokens:
    """Parallel arrays of token hashes, source text indices and slot value hashes (0 if none)."""

    hashes: np.ndarray
    owners: np.ndarray
    fillers: np.ndarray


def tokenize_verbatim_and_templated(texts: list[str]) -> tuple[Tokens, Tokens]:
    """Return the verbatim and templated tokens of the texts. Both ignore punctuation.

    Names are detected by capitalisation, so only the verbatim tokens are case-insensitive.
    """
    characters = CharacterBuffer(texts)
    words = WordTokens(characters)
    token_types = _classify_words(characters, words)

    # Merge numbers or names one character apart, as in "1,200" or "Mary Ann", into a single slot.
    continues_previous = (token_types == np.roll(token_types, 1)) & (
        words.starts - np.roll(words.ends, 1) == 1
    )
    starts = np.flatnonzero(
        ~(continues_previous & ((token_types == NUMBER) | (token_types == NAME)))
    )
    token_types = token_types[starts]
    merged_hashes = np.add.reduceat(words.hashes, starts)

    templated_tokens = Tokens(
        hashes=np.where(token_types == WORD, merged_hashes, PLACEHOLDERS[token_types]),
        owners=words.owners[starts],
        fillers=merged_hashes * ((token_types != WORD) & (token_types != PRONOUN)),
    )
    return (
        Tokens(words.hashes, words.owners, np.zeros_like(words.hashes)),
        templated_tokens,
    )


def _classify_words(characters: CharacterBuffer, words: WordTokens) -> np.ndarray:
    """Classify each word as WORD, NUMBER, NAME, UNIT or PRONOUN."""
    lexicon_indices = np.searchsorted(_LEXICON_HASHES[:-1], words.hashes)
    token_types = _LEXICON_PARTS[lexicon_indices] * (
        _LEXICON_HASHES[lexicon_indices] == words.hashes
    )
    first_chars = characters.points[words.starts]
    second_chars = characters.points[words.starts + 1]
    is_capitalised = characters.table(str.isupper, bool)[first_chars]
    is_capitalised &= characters.table(str.islower, bool)[second_chars]

    token_types[characters.table(str.isdigit, bool)[first_chars]] = NUMBER
    follows_number = (np.roll(token_types, 1) == NUMBER) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    token_types[(token_types == _UNIT_SYMBOL) & follows_number] = UNIT
    token_types[
        is_capitalised & ((token_types == WORD) | (token_types == _UNIT_SYMBOL))
    ] = NAME
    token_types[token_types > PRONOUN] = WORD
    return token_types

"""Replacing personal data by surrogates of the same kind.

A surrogate is a keyed permutation of the letters and digits of what it
replaces, within the set of all strings of the same form. The same entity gets
the same surrogate everywhere, and two entities never share one, without a
table of entities that would have to be kept, joined or protected. The
permutation has no fixed points, so nothing stands for itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.shared import read_table

#: Key for reports and tests. Anyone with the key can undo the surrogates, so published data needs a secret one.
OPEN_KEY = "areacast"

#: Titles that come before a name.
TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Don", "Господин",
          "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Doña", "Госпожа",
          "Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Professorin", "Доктор", "Профессор")
#: Given names by gender and script. A name of a list is replaced by another of it.
GIVEN_NAMES = {
    ("male", "latin"): ("Adam", "Bruno", "Carlos", "David", "Emil", "Felix", "Hugo", "Jean", "John", "Karl", "Leon",
                        "Louis", "Mark", "Paul", "Peter", "Thomas"),
    ("female", "latin"): ("Alice", "Anna", "Carla", "Clara", "Emma", "Eva", "Ines", "Jane", "Julia", "Laura", "Lucia",
                          "Maria", "Marie", "Nora", "Rosa", "Sofia"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Иван", "Николай", "Павел", "Пётр", "Сергей"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Татьяна"),
}
_NAMES_WITH = {name: names for names in GIVEN_NAMES.values() for name in names}
#: Given names that are also common words; alone and without a title they aren't taken for names.
ALSO_WORDS = frozenset(("Clara", "Mark", "Rosa", "Вера"))
#: Letters that stand for each other, by script.
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "àáâäçèéêëìíîïñòóôöùúûü", "абвгдежзийклмнопрстуфхцчшщъыьэюя",
             "αβγδεζηθικλμνξοπρστυφχψω", "0123456789")
_PLACE = {letter: (alphabet, i) for alphabet in ALPHABETS for i, letter in enumerate(alphabet)}

_CAPITAL = f"[{''.join(c for c in map(chr, range(0x2000)) if c.isupper())}]"
#: A capitalized word, without a possessive s.
_WORD = rf"{_CAPITAL}[^\W\d_]*(?:['’](?!s\b)[^\W\d_]+)*"
_GAP = "[ \xa0]"
#: A part of a name, with initials and particles before it.
_PART = (rf"(?:{_CAPITAL}\.{_GAP}?){{0,4}}(?:(?:von|van|der|den|zu|de|del|della|di|da|dos|du|la|le|bin|al){_GAP}){{0,3}}"
         rf"(?:[dl]['’])?{_WORD}(?:-{_WORD})*")
ENTITIES = re.compile(rf"""
    (?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}})(?![0-9A-Za-z]))
  | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))
  | (?P<account>(?<![\w.+-])(?:\d{{4}}[ -]?){{3}}\d{{1,7}}(?![\w-]))
  | (?P<phone>(?<![\w.])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ ]?|\d{{2,4}}[ .-])\d{{3}}[ .-]?\d{{4}}(?!\w)
    | (?<!\w)\+\d{{1,3}}(?:[ .-]?\d{{2,4}}){{2,5}}(?!\w))
""", re.X)
#: A name of up to three parts after titles, or one that starts with a listed given name.
NAMES = re.compile(rf"(?<!\w)(?:(?:(?:{'|'.join(TITLES)})(?:\.{_GAP}?|{_GAP}))+|(?=(?:{'|'.join(_NAMES_WITH)})(?!\w)))"
                   rf"({_PART}(?:{_GAP}{_PART}){{0,2}})")
_CAPITALIZED = re.compile(rf"(?<!\w){_PART}(?:{_GAP}{_PART})*")
_WORDS = re.compile(rf"(?<!\w){_WORD}(\.?)")
_MAY_HOLD_ENTITY = re.compile(r"[0-9@]|[0-9a-fA-F]{32}")


def _permuted(digits: list[int], sizes: list[int], key: bytes) -> list[int]:
    """Another string of the same form: a keyed permutation of mixed-radix numbers, without fixed points.

    It is a Feistel network, one step up in the permuted order, and the network
    undone. A number of a single digit just takes the step.
    """
    half = len(digits) // 2
    moduli = [1, 1]
    numbers = [0, 0]
    for i, (digit, size) in enumerate(zip(digits, sizes)):
        side = i >= half
        numbers[side] = numbers[side] * size + digit
        moduli[side] *= size

    def shift(turn: int) -> int:
        seed = f"{turn}:{numbers[1 - turn % 2]}:{moduli}".encode()
        return int.from_bytes(hashlib.blake2b(seed, key=key).digest(), "big")

    turns = range(6) if half else range(0)
    for turn in turns:
        numbers[turn % 2] = (numbers[turn % 2] + shift(turn)) % moduli[turn % 2]
    whole = (numbers[0] * moduli[1] + numbers[1] + 1) % (moduli[0] * moduli[1])
    numbers[:] = divmod(whole, moduli[1])
    for turn in reversed(turns):
        numbers[turn % 2] = (numbers[turn % 2] - shift(turn)) % moduli[turn % 2]
    out = []
    for i in range(len(sizes) - 1, -1, -1):
        numbers[i >= half], digit = divmod(numbers[i >= half], sizes[i])
        out.append(digit)
    return out[::-1]


def _same_form(text: str, key: bytes, alphabets: dict[str, str] | None = None) -> str:
    """The text with its letters and digits permuted; case, script and all other characters stay."""
    at, digits, alphabet_of = [], [], []
    for i, character in enumerate(text):
        alphabet, place = _PLACE.get(character.lower(), (None, 0))
        if alphabets and character.lower() in alphabets:
            alphabet = alphabets[character.lower()]
            place = alphabet.index(character.lower())
        if alphabet:
            at.append(i)
            digits.append(place)
            alphabet_of.append(alphabet)
    if not at:
        return text
    out = list(text)
    for i, alphabet, digit in zip(at, alphabet_of, _permuted(digits, [len(a) for a in alphabet_of], key)):
        out[i] = alphabet[digit].upper() if text[i].isupper() else alphabet[digit]
    return "".join(out)


_HEX = {digit: "0123456789abcdef" for digit in "0123456789abcdef"}


def surrogate(kind: str, text: str, key: bytes) -> str:
    """What stands for an entity: of the same kind and form, another for each entity."""
    key = hashlib.blake2b(kind.encode(), key=key).digest()
    if kind == "email":
        local, host = text.rsplit("@", 1)
        own, shared = re.fullmatch(r"((?:.*\.)?)([^.]+\.[^.]+)", host).groups()
        return f"{_same_form(f'{local}@{own}', hashlib.blake2b(shared.lower().encode(), key=key).digest())}{shared}"
    if kind == "secret":
        return _same_form(text, key, _HEX)
    if kind == "ip":
        return ".".join(map(str, _permuted([int(part) for part in text.split(".")], [256] * 4, key)))
    if kind == "phone" and text[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
        return country + _same_form(text[len(country):], hashlib.blake2b(country.encode(), key=key).digest())
    return _same_form(text, key)


def _other_name(word: str, key: bytes) -> str:
    """What stands for a word of a name: a listed name for a listed one, else another word of the same form."""
    names = _NAMES_WITH.get(word.capitalize())
    if names:
        other = names[_permuted([names.index(word.capitalize())], [len(names)], key)[0]]
        return other.upper() if word.isupper() else other
    other = _same_form(word, key)
    while other.capitalize() in _NAMES_WITH:
        other = _same_form(other, key)
    return other


def replace_names(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates for the names found in it, wherever their words are mentioned, and the number of mentions."""
    known = {word[0].rstrip(".").lower() for name in NAMES.finditer(text) if name[0] not in ALSO_WORDS
             for word in _WORDS.finditer(name[1])}
    known = {word for word in known if len(word) > 1} - {title.lower() for title in TITLES}
    mentions = 0

    def replaced(run: re.Match) -> str:
        nonlocal mentions
        words = [word[0].rstrip(".") for word in _WORDS.finditer(run[0])]
        if not any(word.lower() in known for word in words):
            return run[0]
        mentions += 1
        return _WORDS.sub(lambda match: _other_name(word, key) + match[1] if (word := match[0].rstrip(".")).lower() in known
                          or len(word) == 1 and match[1] else match[0], run[0])

    return (_CAPITALIZED.sub(replaced, text) if known else text), mentions


def replace_entities(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with surrogates for all entities, and how many of each kind it had."""
    found: dict[str, int] = {}

    def replaced(match: re.Match) -> str:
        kind = match.lastgroup
        found[kind] = found.get(kind, 0) + 1
        return surrogate(kind, match[0], key)

    if _MAY_HOLD_ENTITY.search(text):
        text = ENTITIES.sub(replaced, text)
    text, mentions = replace_names(text, key)
    return text, found | ({"name": mentions} if mentions else {})


def replace_private(docs: DataFrame, text_col: str = "text", key: str = OPEN_KEY) -> DataFrame:
    """Replace e-mail and IP addresses, phone and account numbers, secrets and names in a text column.

    A name is found after a title or by a listed given name. Each capitalized
    word of it is then replaced in the whole text, also where it stands alone.
    Names that have neither a title nor a listed given name anywhere in the text stay.

    Surrogates keep type, format, case and script, and listed given names their gender.
    Equal entities get equal surrogates in every row, whatever their case;
    entities that differ get surrogates that differ. Adds ``entities``, the number replaced
    of each kind; a column of this name is replaced. All other columns and texts
    without entities stay as they are, null and empty ones too.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    @F.arrow_udf("struct<text string, entities map<string, int>>")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [replace_entities(text, secret) if text else (text, {}) for text in texts.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([row[0] for row in rows], pa.string()),
                 pa.array([list(row[1].items()) for row in rows], pa.map_(pa.string(), pa.int32()))], ["text", "entities"])

    return (docs.withColumn("__replaced", replaced(text_col))
            .withColumns({text_col: F.col("__replaced.text"), "entities": F.col("__replaced.entities")})
            .drop("__replaced"))


def documents_without_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates for personal data, and how many there were of each kind."""
    return replace_private(read_table(spark, tables, "documents")).select("doc_id", "text", "entities")

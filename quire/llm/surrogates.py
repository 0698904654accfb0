"""Replace personal data and credentials in texts by consistent surrogates."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import ROW_KEY, stored, utf8, with_arrow_columns, with_row_key

# Forms of address that tell a name, by gender and script.
TITLES = {
    ("f", "latin"): ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora"],
    ("m", "latin"): ["Mr", "Herr", "Monsieur", "Sr", "Señor"],
    ("f", "cyrillic"): ["госпожа", "Госпожа"],
    ("m", "cyrillic"): ["господин", "Господин"],
}
# Endings of surrogate given names; no ending of one gender can be taken for one of the other.
ENDINGS = {
    ("f", "latin"): ["a", "ea", "ella", "ia", "ina"],
    ("m", "latin"): ["bert", "ian", "in", "o", "us"],
    ("f", "cyrillic"): ["а", "ия", "ина"],
    ("m", "cyrillic"): ["ан", "ий", "ислав"],
}
# Syllables for surrogate names.
SYLLABLES = {
    "latin": ["ba", "den", "fel", "gar", "hol", "ker", "lin", "mar", "nor", "pel", "ros", "sten", "tal", "ver", "win", "zan"],
    "cyrillic": ["ба", "вер", "гор", "дан", "зор", "кал", "лен", "мир", "нов", "пол", "рад", "сев", "тар", "фед", "хол", "яр"],
}
_TITLE = {title: who for who, titles in TITLES.items() for title in titles}
_NAME = r"[A-ZÀ-ÖØ-ÞА-Я][a-zß-öø-ÿа-я]+(?:-[A-ZÀ-ÖØ-ÞА-Я][a-zß-öø-ÿа-я]+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-](?:[\w.+-]{0,62}[\w+-])?@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "secret": r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})\b"
              r"|(?<=(?i:password)=)[^\s\"']{6,}|(?<=(?i:token) = \")[^\"\s]{12,}(?=\")|(?<=(?i:token)=)[^\s\"']{12,}",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])[3-6]\d{3}(?:([ -]?)\d{4}\1\d{4}\1\d{1,7})(?![\w-])",
    "person": rf"\b(?P<title>{'|'.join(sorted(_TITLE, key=len, reverse=True))})\.? (?P<name>{_NAME}(?: {_NAME})?)(?!\w)",
}
_FIND = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_CAPITALISED = re.compile(rf"(?<!\w){_NAME}(?!\w)")
# A character that every match of a kind has.
_NEEDS = {"email": "@", "ip": ".", "ssn": "-"}
_DIGIT = re.compile(r"\d")


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    """All matches of a kind; card numbers only with a valid check digit."""
    at = 0
    while m := _FIND[kind].search(text, at):
        valid = kind != "card" or _checksum(_canonical(kind, m[0])) == 0
        at = m.end() if valid else m.start() + 1  # a card may begin inside other digits
        if valid:
            yield m


def _name_parts(text: str) -> dict[str, str]:
    """The names after a form of address, whole and in parts, and the kind of each part.

    A lone word is a family name.  Of two words the first is a given name,
    unless the text also has it alone after a form of address.
    """
    titled = [(m["name"].split(" "), *_TITLE[m["title"]]) for m in _matches("person", text)]
    alone = {words[0] for words, _, _ in titled if len(words) == 1}
    kinds = {}
    for words, _, script in titled:
        kinds[words[-1]] = f"family {script}"
    for words, gender, script in titled:
        if len(words) == 2:
            given = f"family {script}" if words[0] in alone else f"given {gender} {script}"
            kinds.setdefault(words[0], given)
            kinds.setdefault(" ".join(words), f"{given}, family {script}")
    return kinds


def _people(text: str) -> Iterator[tuple[int, int, str, str]]:
    """All mentions of names that stand after a form of address somewhere in the text."""
    kinds = _name_parts(text)
    if not kinds:
        return
    words = []
    for m in _CAPITALISED.finditer(text):
        if m[0] in kinds or "-" not in m[0]:
            words.append((*m.span(), m[0]))
        else:  # a double name may hold a known one
            middle = m.start() + m[0].index("-")
            words += [(m.start(), middle, text[m.start():middle]), (middle + 1, m.end(), text[middle + 1:m.end()])]
    done = 0
    for (a, b, word), (_, end, _) in zip(words, [*words[1:], (0, 0, "")]):
        if a < done:
            continue
        if text[a:end] in kinds:
            b, word = end, text[a:end]
        if word in kinds:
            done = b
            yield a, b, kinds[word], word


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and written form of all entities, in order and without overlap.

    Where two kinds overlap, the one listed first in ``PATTERNS`` wins.  The
    kind of a name lists the kinds of its parts.
    """
    found: list[tuple[int, int, str, str]] = []
    digits = bool(_DIGIT.search(text))
    for kind in PATTERNS:
        if kind == "person" or not digits and kind not in ("email", "secret") or _NEEDS.get(kind, "") not in text:
            continue
        for m in _matches(kind, text):
            a, b = m.span()
            if not any(a < y and x < b for x, y, _, _ in found):
                found.append((a, b, kind, m[0]))
    people = [(a, b, kind, name) for a, b, kind, name in _people(text) if not any(a < y and x < b for x, y, _, _ in found)]
    return sorted(found + people)


def _parts(kind: str, written: str) -> list[tuple[str, str]]:
    """Kind and canonical form of what gets a surrogate of its own: each part of a name, else the entity."""
    return [(kind, _canonical(kind, written))] if kind in PATTERNS else list(zip(kind.split(", "), written.split(" ")))


def _canonical(kind: str, written: str) -> str:
    """What all ways to write an entity share."""
    if kind == "email":
        return written.lower()
    return re.sub(r"\D", "", written) if kind in ("phone", "ssn", "card") else written


class _Draws:
    """Numbers that depend on a key, an entity and the attempt."""

    def __init__(self, key: str, *parts: object):
        self.seed, self.turn, self.left = repr((key, parts)).encode(), 0, b""

    def below(self, n: int) -> int:
        if len(self.left) < 4:
            self.left = hashlib.blake2b(self.seed + self.turn.to_bytes(4, "big")).digest()
            self.turn += 1
        value, self.left = int.from_bytes(self.left[:4], "big"), self.left[4:]
        return value % n


def _same_shape(text: str, draw: _Draws) -> str:
    """Random digits for digits and letters for letters of the same case; the rest stays.

    Hexadecimal text stays hexadecimal.
    """
    pick = {"0": "0123456789", "a": "abcdefghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    if re.fullmatch("(?=.*[a-f])[0-9a-f]{12,}", text):
        pick = dict.fromkeys("0a", "0123456789abcdef")
    elif re.fullmatch("(?=.*[A-F])[0-9A-F]{12,}", text):
        pick = dict.fromkeys("0A", "0123456789ABCDEF")
    kinds = ("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "" for c in text)
    return "".join(pick[k][draw.below(len(pick[k]))] if k else c for c, k in zip(text, kinds))


def _checksum(digits: str) -> int:
    """The Luhn sum of a card number modulo 10; 0 for a valid one."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, canonical: str, key: str, attempt: int = 0) -> str:
    """The canonical form that stands in for an entity."""
    draw = _Draws(key, kind, canonical, attempt)
    if kind == "email":
        local, _, domain = canonical.partition("@")
        return f"{_same_shape(local, draw)}@{_same_shape(domain.split('.')[0], draw)}.example.{('com', 'net', 'org')[draw.below(3)]}"
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind == "card":
        new = canonical[0] + _same_shape(canonical[1:], draw)
        return new[:-1] + str(-_checksum(new[:-1] + "0") % 10)
    if kind == "phone":
        keep = max(0, len(canonical) - 10)
        return canonical[:keep] + _same_shape(canonical[keep:], draw)
    if kind == "secret":
        keep = 4 if re.match("AKIA|gh[pousr]_", canonical) else 0
        return canonical[:keep] + _same_shape(canonical[keep:], draw)
    if kind.startswith(("given", "family")):
        _, *gender, script = kind.split(" ")
        syllables = SYLLABLES[script]
        stem = "".join(syllables[draw.below(len(syllables))] for _ in range(2 - len(gender) + attempt + draw.below(2)))
        endings = ENDINGS[gender[0], script] if gender else [""]
        return (stem + endings[draw.below(len(endings))]).capitalize()
    return _same_shape(canonical, draw)


def _written(kind: str, original: str, new: str) -> str:
    """Put the surrogate's digits where the original has its own."""
    if kind in ("phone", "ssn", "card"):
        digits = iter(new)
        return _DIGIT.sub(lambda _: next(digits), original)
    return new


def _surrogates(rows: DataFrame, key: str) -> DataFrame:
    def start():
        return lambda b: [[surrogate(k, c, key, a) for k, c, a in zip(*(b.column(x).to_pylist() for x in ("kind", "canonical", "attempt")))]]

    return with_arrow_columns(rows, "surrogate string", start)


def later_attempts(known: DataFrame, key: str) -> DataFrame:
    """The entities ``(kind, canonical, attempt)`` whose first surrogate can't stand.

    No two entities may share a surrogate, and none may get one that is itself
    an entity of the corpus.  Of those that clash the first keeps its
    surrogate and the others try again, until none is left.
    """
    drawn = _surrogates(known.withColumn("attempt", F.lit(0)), key)
    settled = stored(drawn, "surrogates")
    real = known.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        first = settled.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canonical")).alias("first"), F.count("*").alias("n"))
        taken = first.join(real, ["kind", "surrogate"], "left").where("n > 1 OR real")
        judged = settled.join(taken, ["kind", "surrogate"], "left").withColumn(
            "again", F.coalesce(F.col("real") | (F.col("first.canonical") != F.col("canonical")), F.col("first.canonical") != F.col("canonical"), F.lit(False)))
        losers = stored(judged.where("again").select("kind", "canonical", (F.col("attempt") + 1).alias("attempt")), "clashes")
        if losers.isEmpty():
            return settled.where("attempt > 0").select("kind", "canonical", "attempt")
        settled = stored(judged.where("NOT again").select(*settled.columns).unionByName(_surrogates(losers, key)), "surrogates")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite ``text`` with surrogates and append ``replaced``, the number of them.

    E-mail addresses, phone, valid card and social security numbers, IPv4 addresses,
    credentials, and names are replaced.  Names are those after a form of
    address, wherever else the text mentions them or a part of them.  A surrogate
    has the kind and format of what it replaces, a given name also its gender,
    and a name its script.  Given and family names have surrogates of their own.
    It depends on ``key`` and the entity, so one entity has the same
    surrogate in every document, and two never share one.  All other characters
    stay.  Null texts stay null.  A column named ``replaced`` is overwritten.

    Nearly all surrogates follow from the key alone.  Only the few entities
    that clashed are looked up, in a table by document that is broadcast if
    small and joined by a shuffle if not.
    """
    keyed = with_row_key(docs)

    def spot():
        def columns(batch):
            return [[[{"kind": k, "canonical": c} for k, c in dict.fromkeys(p for _, _, k, w in entities(t.decode()) for p in _parts(k, w))] for t in utf8(batch, "text")]]

        return columns

    spotted = with_arrow_columns(keyed.select(*ROW_KEY, "text"), "found array<struct<kind:string,canonical:string>>", spot)
    found = stored(spotted.where(F.size("found") > 0).select(*ROW_KEY, F.inline("found")), "entities")
    later = later_attempts(stored(found.select("kind", "canonical").distinct(), "distinct-entities"), key)
    retried = found.join(later, ["kind", "canonical"]).distinct().groupBy(*ROW_KEY).agg(F.collect_list(F.struct("kind", "canonical", "attempt")).alias("_later"))

    def rewrite():
        def columns(batch):
            texts, counts = [], []
            for text, known, later in zip(utf8(batch, "text"), batch.column("text").is_valid().to_pylist(), batch.column("_later").to_pylist()):
                attempts = defaultdict(int, {(x["kind"], x["canonical"]): x["attempt"] for x in later or []})
                text = text.decode()
                parts, at = [], 0
                spans = entities(text)
                for a, b, kind, written in spans:
                    new = " ".join(surrogate(k, c, key, attempts[k, c]) for k, c in _parts(kind, written))
                    parts += [text[at:a], _written(kind, written, new)]
                    at = b
                texts.append("".join([*parts, text[at:]]) if known else None)
                counts.append(len(spans))
            return [texts, counts]

        return columns

    joined = keyed.join(stored(retried, "retried"), ROW_KEY, "left")
    out = with_arrow_columns(joined, "text string, replaced int", rewrite)
    return out.select(*docs.columns, *(["replaced"] if "replaced" not in docs.columns else []))


def rewritten(docs: DataFrame, key: str) -> DataFrame:
    """The same rows and columns with surrogates in ``text``; a column ``n_chars`` follows the text."""
    out = replace_entities(docs, key)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)

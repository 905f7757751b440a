"""Replace personal data and secrets by made-up values of the same kind.

A surrogate is derived from a secret key and the entity, so an entity gets the
same one wherever it occurs, however it is written there. It keeps the entity's
format: digits stay digits, letters keep their case and script, card numbers their
check digit, names their gender. Surrogates are checked over the whole corpus: no
two entities share one, and none is an entity that occurs.

A name is known by a form of address before it. Each of its words is an entity of
its own, and is replaced wherever the text holds it, so that full names, surnames
and later mentions without the address still belong together.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.tables import stored

#: What is looked for, in this order where kinds overlap.
KINDS = {
    "secret": r"""(?<=["'=:\s])(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-[\w-]{20,}|(?=[a-f]*\d)[0-9a-f]{32,128})(?!\w)""",
    # Starting only where a run of such characters starts keeps long runs without an @ cheap.
    "email": r"(?<![\w.+-])[\w.+-]+@\w[\w-]*(?:\.\w[\w-]*)+",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w|\.\d)",
    "phone": r"(?<!\w)(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}"
             # Groups of two digits, two groups, and any other grouping after a country code.
             r"|0\d(?:[ .-]\d\d){4}|\d{3}[ .-]\d{2,3}[ .-]\d\d[ .-]\d\d|0\d{1,4}[ /-]\d{5,8}"
             r"|\+\d(?:[ ./-]?\(?\d\)?){7,14})(?!\w)",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
#: Every entity but a name holds a digit, an @ or one of these starts of a secret.
DIGIT_OR_AT = re.compile(r"[\d@]")
SECRET_STARTS = ["AKIA", "sk-", "ghp_", "gho_", "ghu_", "ghs_", "ghr_"]
#: A name follows one of these forms of address.
ADDRESSES = {
    "male": ["Mr", "Mr.", "Herr", "Herrn", "Señor", "Sr.", "Monsieur", "M.", "господин", "Господин", "г-н", "κύριος",
             "Κύριος", "السيد"],
    "female": ["Mrs", "Mrs.", "Ms", "Ms.", "Miss", "Frau", "Señora", "Señorita", "Sra.", "Madame", "Mme", "Mademoiselle",
               "госпожа", "Госпожа", "г-жа", "κυρία", "Κυρία", "السيدة"],
}
GENDERS = {address: gender for gender, addresses in ADDRESSES.items() for address in addresses}
#: The fewest texts to look for that each address starts with one of.
ADDRESS_STARTS = [a for a in GENDERS if not any(a != b and a.startswith(b) for b in GENDERS)]
_ADDRESS = "|".join(map(re.escape, sorted(GENDERS, key=len, reverse=True)))
_CAPITALISED = rf"(?!(?:{_ADDRESS})\s)[\p{{Lu}}\p{{Lt}}][\p{{L}}\p{{M}}]*"
_PARTICLES = r"(?:(?:v[ao]n|zu[mr]?|de[rnls]?|d[aiou]s?|la|las|los|le|te[nr]|af|bin|ibn|al|el)[\s-])*"
#: A name after its form of address and academic titles. Scripts without capitals don't show where it ends: one word.
NAMED = regex.compile(
    rf"(?<![\p{{L}}\p{{M}}])(?P<address>{_ADDRESS})\s+(?:(?:Dr|Prof|Ing|Dipl)\.[\s-]*)*(?P<name>"
    rf"{_PARTICLES}{_CAPITALISED}(?:(?:['’-]|\.?\s{_PARTICLES}(?<!\p{{Ll}}\.\s)){_CAPITALISED}){{0,4}}"
    r"|[\p{Han}\p{Hiragana}\p{Katakana}]{1,4}(?!\p{L})|(?![\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])\p{Lo}[\p{L}\p{M}]+)")
WORD = regex.compile(r"[\p{L}\p{M}]+")
#: Parts of made-up names, by gender.
NAME_STARTS = ["Al", "Ber", "Cor", "Dar", "El", "Fen", "Gal", "Hol", "Il", "Jor", "Kel", "Lor", "Mar", "Nor", "Or", "Per"]
NAME_MIDDLES = ["", "an", "ber", "den", "eth", "il", "lan", "mer", "or", "ren", "sel", "tam", "ur", "ven", "wen", "yor"]
NAME_ENDS = {"male": ["do", "rick", "mund", "ton"], "female": ["ia", "ella", "ina", "ette"]}
#: Letters for a to z in made-up names of other scripts.
LETTERS = {
    "CYRILLIC": "абкдефгхийклмнопкрстувшжыз",
    "GREEK": "αβκδεφγχιζκλμνοπκρστουβξυζ",
    "ARABIC": "ابكديفغهيجكلمنوبقرستوفوشيز",
}


def canonical(kind: str, text: str) -> str:
    """One spelling for all ways to write an entity."""
    if kind in ("card", "phone"):
        return re.sub(r"\D", "", text)
    if kind in NAME_ENDS:
        return unicodedata.normalize("NFC", text).capitalize()
    return text.replace(" ", "") if kind == "iban" else text.lower() if kind == "email" else text


def _luhn(digits: str) -> int:
    """The card check sum; 0 for a valid number."""
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def surrogate(kind: str, entity: str, key: bytes, attempt: int) -> str:
    """The surrogate of a canonical entity at a given attempt."""
    seed = hashlib.blake2b(f"{kind}\0{entity}\0{attempt}".encode(), key=key).digest()
    stream = iter(memoryview(hashlib.shake_256(seed).digest(4 * (len(entity) + attempt + 16))).cast("I"))

    def draw(n: int) -> int:
        return next(stream) % n

    script = unicodedata.name(entity[0], "").split(" ")[0] if kind in NAME_ENDS else ""
    if script == "LATIN" or script in LETTERS:
        name = NAME_STARTS[draw(16)] + NAME_MIDDLES[draw(16)] * (attempt < 4) \
            + "".join(NAME_MIDDLES[1 + draw(15)] for _ in range(attempt // 4)) + NAME_ENDS[kind][draw(4)]
        if script == "LATIN":
            return name
        letters = str.maketrans("abcdefghijklmnopqrstuvwxyz", LETTERS[script])
        return name.lower().translate(letters).capitalize()
    if kind in NAME_ENDS:
        # Short names have few neighbours, so later attempts are longer.
        entity += entity[-1] * (attempt // 4)
    if kind == "ip":
        ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
        return ".".join(str(a + draw(n)) for a, n in (ranges[len(part)] for part in entity.split(".")))
    hexadecimal = kind == "secret" and re.fullmatch(r"[0-9a-f]+", entity)
    fixed = {"email": entity.rfind("."), "secret": 4 if re.match("AKIA|gh._|sk-", entity) else 0, "iban": 2}.get(kind, 0)
    out = []
    for at, char in enumerate(entity):
        if kind == "email" and at >= fixed or kind != "email" and at < fixed:
            out.append(char)
        elif hexadecimal:
            out.append("0123456789abcdef"[draw(16)])
        elif char.isdecimal():
            out.append(chr(ord(char) - int(char) + draw(10)))
        elif "a" <= char <= "z" or "A" <= char <= "Z":
            out.append(chr((97 if char.islower() else 65) + draw(26)))
        elif char.isalpha():
            # A neighbour in the same block of 16 keeps the script, if it is a letter of the same case.
            same = [c for c in map(chr, range(ord(char) & ~15, (ord(char) | 15) + 1))
                    if c.isalpha() and c.islower() == char.islower()]
            out.append(same[draw(len(same))])
        else:
            out.append(char)
    text = "".join(out)
    if kind == "card" and not _luhn(entity):
        text = next(text[:-1] + str(d) for d in range(10) if not _luhn(text[:-1] + str(d)))
    return text


def written(kind: str, like: str, text: str) -> str:
    """A canonical surrogate in the layout of the occurrence ``like``."""
    if kind in NAME_ENDS:
        return text.upper() if len(like) > 1 and like.isupper() else text
    if kind not in ("card", "phone", "iban"):
        return text
    chars = iter(text)
    return "".join(next(chars) if c.isalnum() else c for c in like)


def names_in(text: str) -> dict[str, str]:
    """Canonical words of the names that a form of address precedes, each with the gender first given to it."""
    names: dict[str, str] = {}
    if any(map(text.__contains__, ADDRESS_STARTS)):
        for match in NAMED.finditer(text):
            for word in WORD.findall(match["name"]):
                # Initials tell too little to be told apart, and particles are no names.
                if not word[0].islower() and (len(word) > 1 or not word.isupper()):
                    names.setdefault(canonical("male", word), GENDERS[match["address"]])
    return names


def occurrences(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and canonical entity of all that is private in a text, in order and without overlaps."""
    found = []
    if DIGIT_OR_AT.search(text) or any(map(text.__contains__, SECRET_STARTS)):
        found = [(*m.span(), m.lastgroup, canonical(m.lastgroup, m[0])) for m in ENTITY.finditer(text)]
    names = names_in(text)
    if not names:
        return found
    taken, at, out = [*found, (len(text), len(text), "", "")], 0, []
    for start, end, *entity in taken:
        for m in WORD.finditer(text, at, start):
            word = canonical("male", m[0])
            # A genitive ending stays.
            known = word if word in names else word[:-1] if word.endswith("s") and word[:-1] in names else None
            if known and not m[0][0].islower():
                out.append((m.start(), m.end() - (known != word), names[known], known))
        out.append((start, end, *entity))
        at = end
    return out[:-1]


def found_in(text: str) -> list[tuple[str, str]]:
    return sorted({(kind, entity) for _, _, kind, entity in occurrences(text)})


ENTITIES = "array<struct<kind:string,entity:string>>"


def _find(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "entity": e} for k, e in found_in(t.as_py() or "")] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("entity", pa.string())])))


def _replace(texts: pa.Array, changes: pa.Array) -> pa.Array:
    out = []
    for text, change in zip(texts.to_pylist(), changes.to_pylist()):
        new = {(c["kind"], c["entity"]): c["surrogate"] for c in change}
        parts, at = [], 0
        for start, end, kind, entity in occurrences(text):
            parts += [text[at:start], written(kind, text[start:end], new[kind, entity])]
            at = end
        out.append("".join(parts) + text[at:])
    return pa.array(out, pa.string())


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """A ``surrogate`` for each distinct ``kind`` and ``entity``, shared with no other and itself no entity."""

    def make(kinds: pa.Array, names: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), names.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(k, e, key, a) for k, e, a in rows], pa.string())

    make = F.arrow_udf(make, "string")
    real = entities.select("kind", F.col("entity").alias("surrogate"))
    rows = entities.withColumn("attempt", F.lit(0))
    while True:
        rows = stored(rows.select("kind", "entity", "attempt", make("kind", "entity", "attempt").alias("surrogate")))
        owner = rows.groupBy("kind", "surrogate").agg(F.min("entity").alias("owner"))
        free = owner.join(real, ["kind", "surrogate"], "left_anti")
        checked = stored(rows.join(free, ["kind", "surrogate"], "left"))
        taken = F.col("owner").isNull() | (F.col("owner") != F.col("entity"))
        if checked.where(taken).isEmpty():
            return rows.drop("attempt")
        rows = checked.withColumn("attempt", F.col("attempt") + taken.cast("int"))


def replace_private(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of private entities, and ``n_entities``, the different ones per text.

    Texts without entities, NULL and empty ones stay as they are. Texts meet their
    surrogates by content, so no ids are needed. A column ``n_entities`` of ``docs``
    is replaced.
    """
    digest = F.sha2(F.col(text_col).cast("binary"), 256)
    entities = F.arrow_udf(_find, ENTITIES)(F.col(text_col))
    found = stored(docs.select(digest.alias("_digest"), F.explode(entities).alias("e")).select("_digest", "e.*"))
    assigned = assign_surrogates(found.select("kind", "entity").distinct(), key)
    changes = (found.join(assigned, ["kind", "entity"]).groupBy("_digest")
               .agg(F.collect_set(F.struct("kind", "entity", "surrogate")).alias("_changes")))
    # Only texts with entities meet their surrogates; the others aren't shuffled.
    marked = docs.withColumn("n_entities", F.size(entities))
    private = marked.where("n_entities > 0").join(changes, digest == F.col("_digest"))
    changed = private.withColumn(text_col, F.arrow_udf(_replace, "string")(F.col(text_col), "_changes"))
    return marked.where("n_entities = 0").unionByName(changed.select(*marked.columns))

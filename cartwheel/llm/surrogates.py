"""Replacing personal data by keyed surrogates that keep its type and form.

E-mail addresses, telephone and card numbers, network addresses and full names
each become another value of the same kind: digits stay digits, vowels stay
vowels, letters keep their script and case, card numbers keep a valid check
digit, and names keep gender and script.  The same value gets the same surrogate
in all texts, different values get different ones, and no address, number or
surname becomes one that the corpus really holds.

Names are replaced word by word, given names by a keyed exchange among those of
their gender and script.  So "Anna Kovel", "Ms. Kovel" and a later "Anna" still
read as one person.  Once a text has named someone in full, the parts of that name
are replaced wherever they stand alone in it, also where such a word means
something else.

A name is found by a known given name, a title or an introduction ("my name is")
before it; a telephone number by its form or a word such as "Tel." before it.
Not found are names without any of these, in capitals throughout, with the
surname first, in declined Russian forms, or in scripts other than Latin and
Cyrillic, and bare local numbers without an area code.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import store, text_or_empty
from cartwheel.llm.given_names import NAMES

GROUP_OF = {name: group for group, names in reversed(NAMES.items()) for name in names}
UPPER, LOWER = ("".join(c for c in map(chr, [*range(0xC0, 0x180), *range(0x400, 0x460)]) if test(c)) for test in (str.isupper, str.islower))
#: A name may follow these even if its given name is not a known one.
TITLES = """Mr Mrs Ms Mx Dr Prof Rev Mr. Mrs. Ms. Mx. Dr. Prof. Rev. Miss Sir Doctor Professor Herr Herrn Frau Monsieur Madame Mademoiselle Mme Mlle M. Señor Señora Señorita Sr. Sra. Srta. Doña
    Signor Signora Senhor Senhora господин госпожа г-н г-жа Господин Госпожа Г-н Г-жа""".split()
INTRODUCTIONS = ["name is", "Name:", "name:", "Name ist", "heiße", "m'appelle", "m’appelle", "nom est", "Nom:", "Nom :", "me llamo", "Me llamo", "nombre es", "Nombre:", "зовут", "Имя:", "ФИО:"]
#: A number may follow these even if its form alone does not show that it is a telephone's.
CALLS = [f"{word}{end}" for word in ("Tel", "tel", "TEL", "Tél", "tél", "Phone", "phone", "Telephone", "telephone", "Telefon", "Téléphone", "téléphone", "Teléfono", "teléfono", "Mobile", "mobile",
                                      "Mobil", "Móvil", "móvil", "Portable", "Handy", "Cell", "cell", "Fax", "fax", "Телефон", "телефон", "Тел", "тел") for end in ("", ":", ".", ".:", " :")]


def any_of(words: Iterable[str]) -> str:
    """A pattern for the words that shares their beginnings, so that a mismatch shows at the first letters."""
    tails: dict[str, list[str]] = {}
    for word in words:
        tails.setdefault(word[:1], []).append(word[1:])
    optional = "?" if tails.pop("", None) else ""
    return f"(?:{'|'.join(re.escape(first) + any_of(rest) for first, rest in tails.items())}){optional}" if tails else ""


def after(words: list[str]) -> str:
    """A pattern for a place behind one of the words and a space."""
    by_length: dict[int, list[str]] = {}
    for word in dict.fromkeys(words):
        by_length.setdefault(len(word), []).append(re.escape(word))
    return "(?:" + "|".join(rf"(?<=(?<!\w)(?:{'|'.join(same)})\s)" for same in by_length.values()) + ")"


PART = rf"(?:[A-Z{UPPER}]['’])?[A-Z{UPPER}][a-z{LOWER}]+(?:[A-Z{UPPER}][a-z{LOWER}]+)?"
SURNAME = rf"(?:(?:van|von|der|den|de|da|do|dos|di|del|della|la|le|du|el|al|bin|ibn|zu|ter|af) ){{0,3}}{PART}(?:-{PART})*\b"
GIVEN = rf"{any_of(GROUP_OF)}(?:-{PART})?"
MIDDLE = rf"(?:{GIVEN}|[A-Z{UPPER}]\.|[А-ЯЁ][а-яё]+(?:вич|ьич|вна|чна)(?= [А-ЯЁ]))"
#: The kinds in order of precedence.
PATTERNS = {
    # Begins where its characters do, or right behind a number found before.
    "email": r"(?:(?<![A-Za-z0-9._%+-])|(?<=\d))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)"
             # National forms: an area code in brackets, 3-3-4 digits, pairs, and codes with a leading zero.
             r"|(?=[\d(])(?<![\w.,+-])(?:(?:[18][ -]?)?\((?!(?:19|20)\d\d\))\d{2,5}\)[ -]?\d{3,4}(?:[ -]?\d{2,4}){1,3}|(?:[18][ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}|8[ -]\d{3}[ -]\d{3}-\d\d-\d\d"
             r"|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})|[679]\d\d(?: \d\d){3}|0\d{2,4}(?:[ /-]\d{5,8}| \d{3,4} \d{3,4})"
             rf"|{after(CALLS)}\(?\d(?:[ ()/.-]{{0,2}}\d){{5,11}})(?![\w-]|[.,]\d)",
    "name": rf"\b(?=[A-Z{UPPER}])(?:{GIVEN} (?:{MIDDLE} ){{0,3}}{SURNAME}(?: {SURNAME})?|{after(TITLES + INTRODUCTIONS)}(?:[A-Z{UPPER}]\. ){{0,2}}{SURNAME}(?: {SURNAME})?)(?![\w.%+-]*@)",
}
#: No value begins with a small letter inside a word; that is seen before any pattern is tried.
FOUND = re.compile(rf"(?:(?=[A-Z{UPPER}\d+(._%-])|(?<![A-Za-z._%+-])(?=[a-z]))(?:{'|'.join(f'(?P<{kind}>{pattern})' for kind, pattern in PATTERNS.items())})")
#: Vowels, consonants, letters with marks, signs and digits: a character becomes another one of its line.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "0123456789", "ъь", "ЪЬ",
             "àáâäãåæèéêëìíîïòóôöõøùúûüý", "çñß", "ÀÁÂÄÃÅÆÈÉÊËÌÍÎÏÒÓÔÖÕØÙÚÛÜÝ", "ÇÑ", "ąęěğıőůűćčďđłńňřśşšťźżž", "ĄĘĚĞŐŮŰĆČĎĐŁŃŇŘŚŞŠŤŹŻŽ", "ёђєіїјљњћўџ", "ЁЂЄІЇЈЉЊЋЎЏ")
WORD = re.compile(rf"\b{PART}\b")
INITIALS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ")


def given_names(key: bytes) -> dict[str, str]:
    """Another name of the same gender and script for each known given name, and another initial for each initial; no two share one."""
    groups: dict[object, list[str]] = {}
    for name, group in GROUP_OF.items():
        groups.setdefault(group, []).append(name)
    for letters in INITIALS:
        groups[letters] = [f"{letter}." for letter in letters]
    mixed = [sorted(names, key=lambda name: hmac.digest(key, name.encode(), hashlib.sha256)) for names in groups.values()]
    return {name: other for names in mixed for name, other in zip(names, names[1:] + names[:1])}


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """Another value of the same kind and form; another ``attempt`` gives another one.  A name is a single word of one."""
    stream = b"".join(hmac.digest(key, f"{kind}\0{value}\0{attempt}\0{n}".encode(), hashlib.sha256) for n in range(len(value) // 32 + 2))
    if kind == "address":
        return ".".join(str(b % 254 + 1) for b in stream[:4])
    start = 0
    if kind == "phone":  # the country, or the digit before an area code, stays
        start = 2 if re.match(r"\+\d{4}", value) else re.match(r"\+\d{1,3}|\(?0|[18](?=[ .(-])|", value).end()
    end = value.rindex(".") if kind == "email" else len(value)
    out = "".join(next((a[(a.index(c) + stream[i]) % len(a)] for a in ALPHABETS if c in a), c) for i, c in enumerate(value[start:end]))
    if kind == "name":  # short names could run out, so later attempts are longer
        letters = next((a for a in ALPHABETS if value[-1] in a), ALPHABETS[0])
        out += "".join(letters[b % len(letters)] for b in stream[end : end + attempt // 8])
    if kind == "card" and check_digit(re.sub(r"\D", "", value)[:-1]) == value[-1]:
        out = out[:-1] + check_digit(re.sub(r"\D", "", out)[:-1])
    return value[:start] + out + value[end:]


def name_words(name: str) -> list[tuple[str, bool]]:
    """The words and separators of a name, and whether each is a surname or other word without a known exchange."""
    words = re.split("([ -])", name)
    return [(w, w[:1].isupper() and not w.endswith(".") and (w not in GROUP_OF or 0 < i == len(words) - 1)) for i, w in enumerate(words)]


def mentions(text: str) -> tuple[list[tuple[int, int, str]], set[str]]:
    """Where personal data stands in a text, as ``start, end, kind`` in order, and the surnames in it."""
    found = [(m.start(), m.end(), m.lastgroup) for m in FOUND.finditer(text)]
    names = [name_words(text[start:end]) for start, end, kind in found if kind == "name"]
    if not names:
        return found, set()
    parts = {w for words in names for w, _ in words if w[:1].isupper() and not w.endswith(".")}
    starts = [start for start, _, _ in found]
    for m in WORD.finditer(text):
        before = bisect_right(starts, m.start()) - 1
        if m.group() in parts and (before < 0 or found[before][1] <= m.start()) and (before + 1 == len(starts) or m.end() <= starts[before + 1]):
            found.append((m.start(), m.end(), "name"))
    return sorted(found), {w for words in names for w, surname in words if surname}


def values_of(text: str) -> list[str]:
    """The different values to be replaced in a text, each as ``kind:value``; given names need none."""
    found, surnames = mentions(text)
    return sorted({f"{kind}:{text[start:end]}" for start, end, kind in found if kind != "name"} | {f"name:{word}" for word in surnames})


def replaced_text(text: str, others: dict[str, str], given: dict[str, str]) -> tuple[str, int]:
    """The text with the surrogates of ``values_of``, and how many mentions were replaced."""
    found, surnames = mentions(text)
    out, at = [], 0
    for start, end, kind in found:
        out.append(text[at:start])
        at, value = end, text[start:end]
        if kind != "name":
            out.append(others[f"{kind}:{value}"])
            continue
        words = name_words(value)
        alone = len(words) == 1 and value in surnames
        out += [others[f"name:{w}"] if surname or alone else given.get(w, w) for w, surname in words]
    return "".join(out) + text[at:], len(found)


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the ``text`` with surrogates and ``n_replaced`` of every row.

    Null texts become empty ones; texts without personal data stay as they are, and
    are never shuffled.  Ids are only passed on, so they may be null or repeat.
    Surrogates depend on ``key`` and on which values the corpus holds.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    given = given_names(key)

    def with_data(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(held=[values_of(t) if FOUND.search(t) else None for t in batch["text"]])
            yield batch[batch["held"].notna()]

    def without_data(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[FOUND.search(t) is None for t in batch["text"]]].assign(n_replaced=0)

    marked = texts.mapInPandas(with_data, f"id {id_type}, text string, held array<string>")
    marked = store(marked.withColumn("version", F.xxhash64("text")), "personal")
    held = marked.select("version", F.explode("held").alias("value")).distinct()
    values = store(held.select("value").distinct(), "values")

    def chosen(attempt: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = [v.split(":", 1) for v in batch["value"]]
                yield batch.assign(other=pd.Series([f"{k}:{surrogate(k, v, key, attempt)}" for k, v in parts], dtype=object, index=batch.index))
        return run

    # A surrogate that is taken, or that is a real value, is drawn again until none is left.
    done, waiting, attempt = None, values, 0
    while True:
        drawn = waiting.mapInPandas(chosen(attempt), "value string, other string")
        real = values.select(F.col("value").alias("other"))
        taken = real if done is None else real.union(done.select("other"))
        first = drawn.groupBy("other").agg(F.min("value").alias("value")).join(taken, "other", "left_anti")
        first = store(first.select("value", "other"), "surrogates")
        done = first if done is None else done.union(first)
        waiting = store(waiting.join(first, "value", "left_anti"), "waiting")
        if waiting.isEmpty():
            break
        attempt += 1

    # Stored, so that the join below can split a text that very many rows share.
    pairs = F.struct("value", F.expr("substring(other, length(substring_index(other, ':', 1)) + 2)").alias("other"))
    per_text = store(held.join(done, "value").groupBy("version").agg(F.map_from_entries(F.collect_set(pairs)).alias("others")), "replacements")

    def replaced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            new = [replaced_text(text, dict(others) if others is not None else {}, given) for text, others in zip(batch["text"], batch["others"])]
            yield pd.DataFrame({"id": batch["id"], "text": [t for t, _ in new], "n_replaced": [n for _, n in new]})

    schema = f"id {id_type}, text string, n_replaced long"
    changed = marked.select("id", "text", "version").join(per_text, "version", "left").select("id", "text", "others").mapInPandas(replaced, schema)
    return texts.mapInPandas(without_data, schema).union(changed).withColumnRenamed("id", id_col)

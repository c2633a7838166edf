"""Replaces personal data by surrogates of the same kind and form.

A surrogate is the original with every character exchanged for one of the same
class: digits stay digits, vowels stay vowels, capitals stay capitals, in their
own script.  The exchange is a keyed permutation (four Feistel rounds over the
two halves of a value), so equal originals get equal surrogates in all
documents, and different ones never meet.  All of it is SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import computed_once
from starling.session import materialize

#: Characters that may stand for each other.
CLASSES = [
    "0123456789",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "АЕИОУЭЮЯ",
    "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
]
#: First names are exchanged within their list, which keeps gender and script.
FIRST_NAMES = [
    ["James", "John", "Robert", "Michael", "William", "David", "Thomas", "Daniel", "Paul", "Mark", "Peter", "Martin"],
    ["Mary", "Anna", "Linda", "Susan", "Sarah", "Karen", "Laura", "Emma", "Julia", "Maria", "Alice", "Helen"],
    ["Иван", "Пётр", "Алексей", "Дмитрий", "Сергей", "Андрей", "Михаил", "Николай"],
    ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна", "Ирина", "Светлана"],
]
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Professor", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Mlle", "Señor", "Señora", "Г-н", "Г-жа"]
#: What people write before their own or an author's name, in the languages of the titles.
INTRODUCTIONS = ["y name is", "ritten by", "igned by", "ch heiße", "ein Name ist", "e m'appelle", "e llamo", "еня зовут"]
#: Digits of a secret, by how its letters are written.
SECRET_DIGITS = {"secret": "0123456789abcdef", "upper secret": "0123456789ABCDEF", "mixed secret": "0123456789abcdefABCDEF"}

_TITLE, _FIRST = "|".join(TITLES), "|".join(name for names in FIRST_NAMES for name in names)
_INTRODUCED = rf"(?<=(?:{'|'.join(INTRODUCTIONS)}) )"
_NAME = r"(?:\p{Lu}\. )*\p{Lu}[\p{L}'-]+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What is found, by kind.  No pattern has a group, and none can start inside a word.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)",
    # Country and check digits, then groups of four; how long it is depends on the country.
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?(?=[A-Z]*\d)[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?![\p{L}\p{N}])",
    "national id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # Keys of online services: what they open, then random characters.
    "service key": r"(?<![\p{L}\p{N}_-])(?:[a-z]{2,10}_){1,2}(?=[A-Za-z]*\d)[A-Za-z\d]{16,}+(?![\p{L}\p{N}_])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ -])?\(?\d{3}\)?[ -]\d{3}[ -]\d{4}(?!\d)",
    # With a country code, digits may be grouped in any way.
    "international phone": r"(?<![\p{L}\d+])(?:\+|00 ?(?=[1-9]\d{0,2}[ ./(-]))(?:[ ./()-]{0,3}\d){8,15}(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    # Without one, a leading zero tells: five pairs, or an area code and the rest.
    "paired phone": r"(?<![\d+.,/-])0[1-9](?:[ .-]\d\d){4}(?![\d]|[.-]\d)",
    "area phone": r"(?<![\d+.,/-])\(?0[1-9]\d{1,4}\)?(?: ?[/-] ?| )(?:\d{5,8}|\d{3,4}(?:[ -]\d{2,4}){1,3})(?!\d)",
    "secret": r"(?<=[\"'=:\s])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?:(?:{_TITLE})\.? )+{_NAME}(?: {_NAME})?|(?:{_FIRST}) {_NAME}|{_INTRODUCED}{_NAME} {_NAME})",
}
ANY = "|".join(PATTERNS.values())
#: Cheap to find, and part of everything above.
HINT = rf"[0-9@]|(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{_TITLE}|{_FIRST})[. ]|{_INTRODUCED})"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _array(texts: list[str]) -> str:
    return f"array({', '.join(map(_literal, texts))})"


def _exchange(half: str, other: str, classes: str, key: str) -> str:
    """SQL: each symbol of ``half`` moved on within its class, by a keyed hash of ``other``.

    Symbols are characters, or the numbers of an IP address.
    """
    return f"""transform(array(sha2(concat({key}, r, array_join({other}, '.')), 256)), h -> transform({half}, (c, i) ->
      transform(array(CAST(conv(substr(h, 2 * (i % 32) + 1, 2), 16, 10) AS INT)), by ->
        IF(kind = 'ip', CAST((CAST(c AS INT) + by) % 256 AS STRING),
          coalesce(get(transform(filter({classes}, k -> instr(k, c) > 0),
                                 k -> substr(k, (instr(k, c) - 1 + by) % length(k) + 1, 1)), 0), c)))[0]))[0]"""


def _permuted(value: str, kind: str, key: str) -> str:
    """SQL: the keyed permutation of a value among all values of its form."""
    digits = " ".join(f"WHEN {_literal(k)} THEN {_array([d])}" for k, d in SECRET_DIGITS.items())
    classes = f"CASE kind {digits} ELSE {_array(CLASSES)} END"
    return f"""transform(array(struct({value} AS v, {kind} AS kind)), x -> transform(array(x.kind), kind ->
      aggregate(sequence(1, 4),
        transform(array(split(x.v, IF(kind = 'ip', '[.]', ''))), s -> struct(
          slice(s, 1, size(s) div 2) AS a, slice(s, size(s) div 2 + 1, size(s)) AS b))[0],
        (halves, r) -> struct(halves.b AS a, {_exchange('halves.a', 'halves.b', classes, key)} AS b),
        halves -> array_join(concat(halves.a, halves.b), IF(kind = 'ip', '.', ''))))[0])[0]"""


def _permuted_outside(value: str, kind: str, key: str, reserved: str) -> str:
    """SQL: the same permutation, but never onto a ``y`` for which ``reserved`` holds.

    Such a result is permuted on until it leaves the reserved values.  That keeps
    different values apart, as long as none of the reserved ones gets here itself.
    """
    steps = sum(map(len, FIRST_NAMES))
    return f"aggregate(sequence(0, {steps}), {value}, (y, turn) -> IF(turn = 0 OR {reserved}, {_permuted('y', kind, key)}, y))"


def surrogate(entity: str, key: str) -> str:
    """SQL for the surrogate of the SQL expression ``entity`` under a secret ``key``.

    An email keeps its top-level domain and reserved example domains, a phone
    number a country code that is set apart, an account number its country, a
    service key what stands before its random part, and a person the title.  A last name maps alike
    with and without a first name.  A very short name can map to itself.
    """
    key = _literal(key)
    names = f"array({', '.join(_array(n) for n in FIRST_NAMES)})"
    name = f"""coalesce(
      get(transform(filter({names}, l -> array_contains(l, w)), l -> element_at(l, CAST(
        (array_position(l, w) + CAST(conv(substr(sha2(concat({key}, l[0]), 256), 1, 6), 16, 10) AS INT) % (size(l) - 1)) % size(l) + 1 AS INT))), 0),
      {_permuted_outside('w', "'person'", key, f"array_contains(flatten({names}), y)")})"""
    secret = f"CASE WHEN NOT {entity} RLIKE '[A-F]' THEN 'secret' WHEN {entity} RLIKE '[a-f]' THEN 'mixed secret' ELSE 'upper secret' END"
    title = "^(?:" + "|".join(TITLES) + r")\.?$"
    domain = f"IF(d RLIKE '(^|[.])example[.][a-z]+$', d, concat({_permuted_outside(r"regexp_extract(d, '^(.*)[.]', 1)", "'email'", key, "y RLIKE '(^|[.])example$'")}, '.', substring_index(d, '.', -1)))"
    return f"""CASE
      WHEN {entity} LIKE '%@%' THEN concat({_permuted(f"substring_index({entity}, '@', 1)", "'email'", key)}, '@',
        transform(array(substring_index({entity}, '@', -1)), d -> {domain})[0])
      WHEN {entity} RLIKE '^[0-9]+([.][0-9]+){{3}}$' THEN {_permuted(entity, "'ip'", key)}
      WHEN {entity} RLIKE '^[0-9A-Fa-f]{{32,}}$' THEN {_permuted(entity, secret, key)}
      WHEN {entity} RLIKE '^[A-Z]{{2}}[0-9]{{2}}' THEN concat(left({entity}, 2), {_permuted(f"substr({entity}, 3)", "'number'", key)})
      WHEN {entity} RLIKE '^[a-z]+_' THEN concat(regexp_extract({entity}, '^(?:[a-z]+_)+', 0),
        {_permuted(f"regexp_replace({entity}, '^(?:[a-z]+_)+', '')", "'number'", key)})
      WHEN {entity} RLIKE '^[+][0-9]{{1,3}}[ ./(-]' THEN concat(regexp_extract({entity}, '^[+][0-9]+', 0),
        {_permuted(f"regexp_replace({entity}, '^[+][0-9]+', '')", "'phone'", key)})
      WHEN {entity} RLIKE '^[+0-9(]' THEN {_permuted(entity, "'number'", key)}
      ELSE array_join(transform(split({entity}, ' '), w -> IF(w RLIKE {_literal(title)}, w, {name})), ' ')
    END"""


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace all personal data in ``text_col``; adds ``entities`` and ``surrogates``, in order.

    Columns of these names in ``docs`` are replaced.  The rest of each text stays
    as it is.  Null and empty texts stay so, with no entities.
    """
    docs = docs.drop(*[c for c in ("entities", "surrogates") if c != text_col])
    text, nothing = F.col(text_col), F.array().cast("array<string>")
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    docs = computed_once(docs, entities=F.coalesce(found, nothing))
    docs = computed_once(docs, surrogates=F.expr(f"transform(entities, e -> {surrogate('e', key)})"))
    between = F.split(text, ANY, -1)
    replaced = F.array_join(F.zip_with(between, "surrogates", lambda t, s: F.concat(t, F.coalesce(s, F.lit("")))), "")
    return docs.withColumn(text_col, F.when(F.size("entities") > 0, replaced).otherwise(text))


def replace_distinctly(docs: DataFrame, key: str, text_col: str = "text", keys: int = 3) -> DataFrame:
    """:func:`replace_personal_data`, written to a table and checked: no surrogate stands for two originals.

    If one does, all texts are replaced anew under a key derived from ``key``.
    After ``keys`` of them the job fails.
    """
    for turn in range(keys):
        done = materialize(replace_personal_data(docs, key + "'" * turn, text_col), "pseudonymous")
        if collisions(done).isEmpty():
            return done
    raise RuntimeError(f"different personal data got the same surrogates under each of {keys} keys")


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals, over all documents: ``surrogate``, ``originals``.

    Empty unless two kinds of data take the same form; then another key helps.
    """
    pairs = replaced.select(F.explode(F.arrays_zip("entities", "surrogates")).alias("p")).select("p.*").distinct()
    return pairs.groupBy(F.col("surrogates").alias("surrogate")).agg(F.count("*").alias("originals")).where("originals > 1")

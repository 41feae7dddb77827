"""Personal data replaced by consistent surrogates, in Spark SQL only.

Emails, phone and card numbers, IP addresses and titled person names are found
by pattern.  Each distinct entity gets a replacement drawn from a keyed hash, of
the same type and layout: digits keep their punctuation, names keep title,
gender and script.  The same entity gets the same surrogate everywhere.  A check
over all entities redraws surrogates that two entities share or that equal a real
one, so different entities stay different.

A family name has one surrogate wherever it stands, so "Mr John Smith" and "Mr Smith"
stay one family.  Given names are told apart within their family.

Digits are as often other numbers.  Those in a row count as a card only with a valid
check digit and an issuer's first digit.  Groups of digits count as a phone number only
with a +, brackets, a leading 0, a word for phone before them or a national layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTRY = r"\+\d{1,3}[ .-]?(?:\(0\)[ ]?)?"
PHONES = [
    r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ ]?|\d{2,4}[ .-])|(?:1[ .-])?\(\d{2,4}\)[ ]?|0\d{1,3}[ .-])\d{3,4}[ .-]\d{3,4}",  # +1 (216) 555-4155
    r"(?:1[ .-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}",  # 415-555-0123
    r"(?<=(?i:phone|tel|telefon|teléfono|téléphone|mobile|call|fax)[.:]{0,2}[ ]{0,2})\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}",
    rf"(?:{COUNTRY}|0)\d(?:[ .-]\d\d){{4}}",  # 06 12 34 56 78
    rf"(?:{COUNTRY})?[6-9]\d(?:\d[ .-]\d\d|[ .-]\d{{3}})(?:[ .-]\d\d){{2}}",  # 612 34 56 78, 91 123 45 67
    rf"(?:{COUNTRY}|\(?0)\d{{2,4}}\)?[ /-]\d{{5,8}}(?:-\d{{1,4}})?",  # 030 1234567
    r"\+[1-9](?:[ /()-]{0,2}\d){8,14}",  # +14155550123 and other groups
]
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+"
NAME = rf"{NAME}(?:['’-]?{NAME}){{0,4}}"  # McDonald, O'Brien, Smith-Jones
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "card": r"(?<![\w.+-])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?![\w-])",
    "phone": rf"(?<![\w.+-])(?:{'|'.join(PHONES)})(?![\w-])",
    "person": rf"(?<!\w)(?:Mrs?|Ms|Dr|Prof|Mme|Sra?|Señora?|Herr|Frau|Monsieur|Madame|Господин|Госпожа)\.? {NAME}(?: {NAME}){{0,2}}(?!\p{{L}})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
FEMALE_TITLE = "^(Mrs|Ms|Mme|Sra|Señora|Frau|Madame|Госпожа)"
GIVEN = {  # by script and gender
    ("latin", "f"): ["Ada", "Clara", "Elena", "Greta", "Irene", "Laura", "Marta", "Nora"],
    ("latin", "m"): ["Bruno", "David", "Felix", "Hugo", "Leon", "Marco", "Oscar", "Simon"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"],
}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "xi", "zo"],
    "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "зе", "жи", "цо"],
}
MAX_DRAWS = 50


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _type(entity: Column) -> Column:
    """The kind of a match; NULL for digits that are no card number."""
    kind = F.coalesce(*(F.when(entity.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()), F.lit("phone"))
    return F.when(~((kind == "card") & entity.rlike("^[0-9]+$")) | (entity.rlike("^[2-6]") & _luhn(entity)), kind)


def _normal(kind: Column, entity: Column) -> Column:
    """What all spellings of one entity share."""
    return F.when(kind.isin("card", "phone"), F.regexp_replace(entity, r"\D", "")) \
        .when(kind == "person", F.translate(F.regexp_replace(entity, r"^(\S+?)\.? ", "$1 "), "’", "'")).when(kind == "email", F.lower(entity)).otherwise(entity)


def _draw(key: str, kind: Column, normal: Column, attempt: Column) -> Column:
    """The surrogate's normal form."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, normal, attempt), 256)

    def number(at: int | Column, modulus: int, digits: int = 8) -> Column:
        return F.conv(F.substr(digest, F.lit(at), F.lit(digits)), 16, 10).cast("long") % modulus

    def pick(names: list[str], at: Column) -> Column:
        return F.get(F.array(*map(F.lit, names)), number(at, len(names), 2).cast("int"))

    fixed = F.when(kind == "card", 1).otherwise(F.greatest(F.length(normal) - 10, F.lit(1)))
    digits = F.left(F.concat(F.left(normal, fixed), F.substring(F.translate(digest, "abcdef", "135790"), 1, 19)), F.length(normal))
    # A valid card number gets a valid one.
    body = F.left(digits, F.length(normal) - 1)
    checked = F.concat(body, F.filter(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: _luhn(F.concat(body, d)))[0])
    script = F.when(normal.rlike(r"\p{IsCyrillic}"), F.lit("cyrillic")).otherwise(F.lit("latin"))
    # Names grow with the attempts, so that any number of them find a free one.
    family = given = F.lit("")
    for letters, syllables in SYLLABLES.items():
        built = F.array_join(F.transform(F.sequence(F.lit(0), 4 + F.floor(attempt / 5).cast("int")), lambda i: pick(syllables, 1 + 2 * i)), "")
        family = F.when(script == letters, F.initcap(built)).otherwise(family)
    for (letters, gender), names in GIVEN.items():
        joined = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(attempt / 3).cast("int")), lambda i: pick(names, 1 + 2 * i)), "-")
        given = F.when((script == letters) & normal.startswith(gender), joined).otherwise(given)
    return F.when(kind == "email", F.concat(F.translate(F.left(digest, F.lit(14)), "0123456789", "ghkmnprstv"), F.lit("@example.org"))) \
        .when(kind == "ip", F.concat_ws(".", 1 + number(1, 223), number(9, 256), number(17, 256), 1 + number(25, 254))) \
        .when(kind == "family", family).when(kind == "given", F.concat(F.substring_index(normal, "|", 2), F.lit("|"), given)) \
        .when((kind == "card") & _luhn(normal), checked).otherwise(digits)


def _layout(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate written as the entity was: its digits fill the same places."""
    state = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    filled = F.aggregate(F.split(entity, ""), state, lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s["out"], F.substr(surrogate, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))))["out"]
    titled = F.concat(F.regexp_extract(entity, r"^(\S+ )", 1), surrogate)
    return F.when(kind.isin("card", "phone"), filled).when(kind == "person", titled).otherwise(surrogate)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, normal, surrogate) of each distinct (kind, normal).

    Surrogates are redrawn until no two entities of a kind share one and none is
    itself an entity; after MAX_DRAWS draws the job fails rather than merge two.
    """
    drawn = entities.select("kind", "normal").distinct().withColumn("attempt", F.lit(0)) \
        .withColumn("surrogate", _draw(key, F.col("kind"), F.col("normal"), F.col("attempt"))).checkpoint()
    for _ in range(MAX_DRAWS):
        real = drawn.select("kind", F.col("normal").alias("surrogate"), F.lit(None).cast("string").alias("owner"), F.lit(1).alias("real"))
        taken = drawn.select("kind", "surrogate", F.col("normal").alias("owner"), F.lit(0).alias("real")).unionByName(real) \
            .groupBy("kind", "surrogate").agg(F.count("owner").alias("owners"), F.min("owner").alias("first"), F.max("real").alias("real")) \
            .where((F.col("owners") > 1) | ((F.col("owners") > 0) & (F.col("real") == 1))).checkpoint()
        if taken.isEmpty():
            return drawn.select("kind", "normal", "surrogate")
        again = (F.col("real") == 1) | (F.col("first") != F.col("normal"))
        drawn = drawn.join(taken, ["kind", "surrogate"], "left") \
            .withColumn("attempt", F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int")) \
            .select("kind", "normal", "attempt", _draw(key, F.col("kind"), F.col("normal"), F.col("attempt")).alias("surrogate")).checkpoint()
    raise RuntimeError("surrogates still collide: too many entities for their format")


def _surrogates(found: DataFrame, key: str) -> DataFrame:
    """(kind, normal, surrogate) of each entity found; those of people are put together from their names."""
    entities = found.where("kind IS NOT NULL").select("kind", "normal").distinct().checkpoint()
    names = F.regexp_extract("normal", r"^\S+ (?:(.+) )?(\S+)$", 1), F.regexp_extract("normal", r"(\S+)$", 1)
    gender = F.when(F.col("normal").rlike(FEMALE_TITLE), "f").otherwise("m")
    people = entities.where("kind = 'person'").select("normal", names[1].alias("family"), F.when(names[0] != "", F.concat_ws("|", gender, names[1], names[0])).alias("given"))
    parts = entities.where("kind != 'person'") \
        .unionByName(people.select(F.lit("family").alias("kind"), F.col("family").alias("normal"))) \
        .unionByName(people.where("given IS NOT NULL").select(F.lit("given").alias("kind"), F.col("given").alias("normal")))
    drawn = assign_surrogates(parts, key)
    families = drawn.where("kind = 'family'").select(F.col("normal").alias("family"), F.col("surrogate").alias("new_family"))
    given = drawn.where("kind = 'given'").select(F.col("normal").alias("given"), F.substring_index("surrogate", "|", -1).alias("new_given"))
    # Of people without a given name there is one per title and family, so they make no hot key.
    people = people.where("given IS NOT NULL").join(given, "given").select("normal", "family", "new_given") \
        .unionByName(people.where("given IS NULL").select("normal", "family", F.lit(None).cast("string").alias("new_given"))) \
        .join(families, "family").select(F.lit("person").alias("kind"), "normal", F.concat_ws(" ", "new_given", "new_family").alias("surrogate"))
    return drawn.where("kind NOT IN ('family', 'given')").unionByName(people)


def pseudonymize(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with entities in ``text`` replaced, and ``n_entities`` (int) added.

    Other columns stay as they are; a null text stays null with 0 entities.  The
    texts are scanned once; only texts with an entity are rebuilt.  Repeated rows get
    equal results.
    """
    columns = [c for c in docs.columns if c != "n_entities"]
    found = docs.select(F.col(doc_id).alias("__id"), F.xxhash64(text).alias("__h"),
                        F.posexplode(F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("i", "entity")) \
        .withColumn("kind", _type(F.col("entity"))).withColumn("normal", _normal(F.col("kind"), F.col("entity"))).checkpoint()
    new = _layout(F.col("kind"), F.col("entity"), F.col("surrogate"))
    replaced = found.join(_surrogates(found, key), ["kind", "normal"]).select("__id", "__h", F.struct("i", new.alias("new"), F.lit(1).alias("n")).alias("r")) \
        .unionByName(found.where("kind IS NULL").select("__id", "__h", F.struct("i", F.col("entity").alias("new"), F.lit(0).alias("n")).alias("r"))) \
        .groupBy("__id", "__h").agg(F.sort_array(F.collect_set("r")).alias("__r")) \
        .select("__id", "__h", F.col("__r")["new"].alias("__new"), F.aggregate(F.col("__r")["n"], F.lit(0), lambda a, b: a + b).alias("__n"))
    joined = docs.join(replaced, docs[doc_id].eqNullSafe(replaced["__id"]) & (F.xxhash64(docs[text]) == replaced["__h"]), "left")
    rebuilt = F.array_join(F.zip_with(F.split(docs[text], ANY, -1), F.col("__new"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return joined.select(*(F.when(F.col("__new").isNull(), docs[c]).otherwise(rebuilt).alias(c) if c == text else docs[c] for c in columns),
                         F.coalesce("__n", F.lit(0)).alias("n_entities"))

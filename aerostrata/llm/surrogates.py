"""Replacing personal data and secrets by surrogates.

Each found entity becomes another of its own type: digits stay digits, letters
keep their case, a valid card number stays valid, a name keeps the gender of
the title before it and its script. A name that follows a title once is replaced
wherever the same text repeats it or a part of it. The surrogate follows from the entity and a
secret key, so the same entity gets the same surrogate everywhere. Two entities
that would share a surrogate are told apart by a check over all distinct
entities, which moves all but one of them to their next surrogate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.storage import stored

MALE = "Mr|Herr|Herrn|Monsieur|Señor|Sr|господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа"
TITLE = rf"\b(?:{MALE}|{FEMALE})\b"
# A hyphen or apostrophe belongs to a name if more than one letter follows: O'Brien, not Smith's.
NAME = rf"(?!{TITLE})\p{{Lu}}(?:\p{{L}}|['’-](?=\p{{L}}{{2}}))++"
# Who is addressed by "Dear" with two words that are no name.
ROLE = r"(?:Sirs?|Madam|Customer|Friends?|Colleagues?|Team|Hiring|Valued|Editor|Readers?|Members?|All)\b"
BEFORE_NAME = rf"(?:{TITLE}\.? (?:\p{{Lu}}\. ?)*+|\bDear (?!{ROLE})(?={NAME} {NAME}))"
TITLED = rf"{BEFORE_NAME}{NAME}(?: {NAME})*+"
SECRET_NAME = "(?i:password|passwd|pwd|secret|token|api[_-]?key)"
SECRET = rf"{SECRET_NAME}[\"']?\s{{0,2}}[=:]\s{{0,2}}[\"']?"
HEX = "[0-9A-Fa-f]{1,4}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
VERSION = r"(?i:version|section|release|chapter|clause|part|v|§)"  # numbers with three dots follow it too
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
# What all entities have in common is asked first, so that most places in a text
# are left after a look at one or two characters: within a word, an entity starts
# only with a digit. Names are looked for apart.
START = r"(?:(?<!\p{L})|(?=\d))(?=[!-~\p{L}])"
ENTITY = START + "(?:%s)" % "|".join([
    # Behind a secret's name: anything in quotes or right after "=", else what is no plain word.
    rf"(?<=[=:\s\"'])(?<=[=:]\s{{0,2}}[\"']?)(?<={SECRET})(?:(?<=[=\"'])|(?=[A-Za-z+/_.-]*\d|[A-Za-z]*[a-z][A-Z]))"
    r"(?![\w.]*\()[A-Za-z0-9+/_.-]{8,}",
    r"(?<=PRIVATE KEY-----\s{1,4})[A-Za-z0-9+/=\s]{16,}+(?=-----END)",
    r"(?<=\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-))(?=[\w-]*\d)[\w-]{16,}",
    r"\beyJ[\w-]{8,}(?:\.[\w-]{8,}){2}",
    r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]{1,64}+@[\p{L}\p{N}_-]+(?:\.[\p{L}\p{N}_-]+)+",
    rf"(?<![\w.])(?<!{VERSION}[ .]{{0,2}})(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)",
    rf"(?<![\w:.])(?:(?:{HEX}:){{7}}{HEX}|(?=[A-Fa-f:]*\d)(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\w:])",
    rf"\b{IBAN}\b",
    r"(?<![\d+.,-])(?:\d{4}(?<c>[ -]?)\d{4}\k<c>\d{4}\k<c>\d{4}|3\d{3}(?<d>[ -]?)\d{6}\k<d>\d{4,5}|4\d{12}|6\d{18})"
    r"(?!\d|[ .,-]\d{1,3}(?!\d))",
    r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\w(])(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}(?!\d)",
    r"(?<![\w+.,:/-])(?<!\d )(?=(?:(?:\d ?){10,11}|(?:\d-?){10,11})(?![ -]?\d))"
    r"0[1-9]\d{0,3}(?<p>[ -])\d{2,4}(?:\k<p>\d{2,4}){1,3}(?![\d:])",
    r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
])
# Every entity has a digit or an at sign, or follows a title or a secret's name.
HINT = rf"[0-9@]|{TITLE}|\bDear |{SECRET_NAME}"
PLAIN = "plain"  # the kind of what looks like an entity but fails its checksum

GIVEN = {
    "given_m": "Adam Bruno Carl David Emil Felix Georg Henry Ivan Jonas Karl Louis Martin Noah Oscar Paul".split(),
    "given_f": "Alice Berta Clara Diana Emma Flora Greta Helen Irene Julia Karin Laura Maria Nora Olga Paula".split(),
    "given_m_cyrillic": "Антон Борис Виктор Денис Егор Иван Кирилл Леонид Максим Николай Олег Павел".split(),
    "given_f_cyrillic": "Анна Вера Галина Дарья Елена Ирина Ксения Лидия Мария Нина Ольга Полина".split(),
}
SYLLABLES = {
    "surname": "bar ben dor fel gar hol kan lin mar nor pel ras sel tan ver wil".split(),
    "surname_cyrillic": "бар вен гор дол жар зим кал лин мор нар пол рус сел тар".split(),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _valid_account(number: Column) -> Column:
    """The check of international account numbers: what is left of 97."""
    digits = lambda left, c: F.when(c.rlike("[0-9]"), left * 10 + F.ascii(c) - 48).otherwise(
        left * 100 + F.ascii(c) - 55) % 97
    turned = F.concat(F.substring(number, 5, 40), F.substring(number, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), digits) == 1


def _names(text: Column) -> Column:
    """The parts of all names that follow a title somewhere in the text: given
    names by the title's gender, then a surname."""

    def parts(titled: Column) -> Column:
        given = F.when(titled.rlike(rf"^(?:{FEMALE})\b|^Dear \p{{L}}+a "), "given_f").otherwise("given_m")
        words = F.split(F.regexp_replace(titled, rf"^{BEFORE_NAME}", ""), " ")
        return _with(words, lambda words: F.transform(words, lambda w, k: F.struct(
            F.concat(F.when(k == F.size(words) - 1, "surname").otherwise(given),
                     F.when(w.rlike(r"\p{IsCyrillic}"), "_cyrillic").otherwise("")).alias("kind"),
            F.lower(w).alias("entity"), w.alias("form"))))

    return F.array_distinct(F.flatten(F.transform(
        F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)), parts)))


def _pattern(names: Column) -> Column:
    """What to look for in a text: entities, and its own names wherever they stand,
    also in capitals."""
    words = F.transform(names, lambda n: n["form"])
    known = F.array_join(F.array_distinct(F.concat(words, F.transform(words, F.upper))), "|")
    one = F.concat(F.lit("(?:"), known, F.lit(r")(?![\p{L}\d_])"))
    return F.when(F.size(names) > 0, F.concat(
        F.lit(rf"{ENTITY}|(?<![\p{{L}}\d_])"), one, F.lit("(?: "), one, F.lit(")*+"))).otherwise(ENTITY)


def _parts(found: Column, before: Column, names: Column) -> Column:
    """What an entity is made of: its kind, the entity in a form that does not
    depend on its spelling, and the spelling. Only names have several parts; each is
    of the kind that it has where the text first names it with a title."""
    named = lambda word: F.struct(F.filter(names, lambda n: n["entity"] == F.lower(word))[0]["kind"].alias("kind"),
                                  F.lower(word).alias("entity"), word.alias("form"))
    one = lambda kind, entity: F.array(F.struct(
        F.lit(kind).alias("kind"), entity.alias("entity"), found.alias("form")))
    digits, packed = F.regexp_replace(found, r"\D", ""), F.regexp_replace(found, " ", "")
    return (F.when(before.rlike(rf"{SECRET}$"), one("secret", found))
            .when(found.contains("@"), one("email", F.lower(found)))
            .when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$"), one("address", found))
            .when(F.exists(names, lambda n: n["entity"] == F.lower(F.substring_index(found, " ", 1))),
                  F.transform(F.split(found, " "), named))
            .when(found.rlike(rf"^(?:{IBAN})$") & ~_valid_account(packed), one(PLAIN, found))
            .when(found.rlike("^[0-9A-Fa-f]*:"), one("secret", F.lower(found)))
            .when(found.rlike("[A-Za-z]"), one("secret", packed))
            .when(F.length(digits) >= 13, F.when(_valid(digits), one("card", digits)).otherwise(one(PLAIN, found)))
            .otherwise(one("number", digits)))


def _drawn(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """64 numbers from 0 to 255 that follow from the entity and the key."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, attempt.cast("string"), entity), 512)
    return _with(digest, lambda d: F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: F.conv(
        F.substring(d, 2 * k + 1, F.lit(2)), 16, 10).cast("int")))


def _picked(choices: list[str], drawn: Column, count: Column, between: str) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.get(
        F.array(*map(F.lit, choices)), F.get(drawn, k % 64) % len(choices))), between)


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity, still without the separators of a spelling."""

    def made(drawn: Column) -> Column:
        more = F.floor(attempt / 3).cast("int")  # longer names once short ones run out
        letters = F.when(entity.rlike("^[0-9a-f:]+$"), 6).otherwise(26)
        marks = F.array_join(F.transform(F.split(F.regexp_replace(entity, "@.*", ""), ""), lambda c, k: (
            F.when(c.rlike("[0-9]"), (F.get(drawn, k % 64) % 10).cast("string"))
            .when(c.rlike(r"\p{Ll}"), F.chr(97 + F.get(drawn, k % 64) % letters))
            .when(c.rlike(r"\p{Lu}"), F.chr(65 + F.get(drawn, k % 64) % 26)).otherwise(c))), "")
        out = F.when(kind == "email", F.concat(marks, F.lit("@"), F.array_join(F.transform(
            F.slice(drawn, 57, 8), lambda n: F.chr(97 + n % 26)), ""), F.lit(".example")))
        out = out.when(kind == "address", F.array_join(F.transform(
            F.slice(drawn, 1, 4), lambda n: (n % 254 + 1).cast("string")), "."))
        out = out.when(kind == "card", _with(
            F.substring(marks, F.lit(1), F.length(marks) - 1), lambda start: F.filter(F.transform(
                F.sequence(F.lit(0), F.lit(9)), lambda n: F.concat(start, n.cast("string"))),
                _valid)[0]))
        for name, choices in GIVEN.items():
            out = out.when(kind == name, _picked(choices, drawn, more + 1, "-"))
        for name, choices in SYLLABLES.items():
            out = out.when(kind == name, F.initcap(_picked(choices, drawn, more + 3, "")))
        return out.otherwise(marks)

    return _with(_drawn(kind, entity, attempt, key), made)


def _spelled(made: Column, kind: Column, form: Column) -> Column:
    """Numbers take the separators of the spelling that they replace."""
    step = lambda out, c: F.when(c.rlike("[0-9]"), F.struct(
        F.concat(out["text"], F.substring(made, out["used"] + 1, F.lit(1))).alias("text"),
        (out["used"] + 1).alias("used"))).otherwise(F.struct(
            F.concat(out["text"], c).alias("text"), out["used"].alias("used")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.when(kind.isin("card", "number"), F.aggregate(
        F.split(form, ""), start, step, lambda out: out["text"])).otherwise(made)


def _taken_apart(text: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of what stands between the entities of a text and of the parts of every
    entity, in order; both are NULL if the text has none for sure."""

    def apart(names: Column) -> Column:
        pattern = _pattern(names)
        gaps = F.when(text.rlike(HINT), F.split(text, pattern, -1))
        return _with(gaps, lambda gaps: _with(F.when(F.size(gaps) > 1, F.transform(
            F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda e, k: _parts(e, F.get(gaps, k), names))), lambda found: use(gaps, found)))

    return _with(_names(text), apart)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """For distinct (kind, entity): the attempt whose surrogate no other entity
    has and which is no entity of the table itself."""
    known = entities.select("kind", F.col("entity").alias("made")).withColumn("real", F.lit(True))
    # Names start as long as it takes to have one for each, so that few are drawn twice.
    many = F.log(F.count("*"))
    longer = entities.groupBy("kind").agg(
        F.when(F.col("kind").startswith("given"), F.floor(many / F.log(F.lit(12))))
        .when(F.col("kind").startswith("surname"), F.greatest(F.floor(many / F.log(F.lit(14))) - 2, F.lit(0)))
        .otherwise(0).alias("longer"))
    table = entities.join(F.broadcast(longer), "kind").select(
        "kind", "entity", (3 * F.col("longer")).cast("int").alias("attempt"))
    while True:
        table = stored(table.withColumn("made", surrogate(
            F.col("kind"), F.col("entity"), F.col("attempt"), key)), "surrogates")
        place = F.row_number().over(Window.partitionBy("kind", F.lower("made")).orderBy("attempt", "entity"))
        judged = (table.withColumn("place", place)
                  .join(known.withColumnRenamed("made", "low"), [
                      table["kind"] == known["kind"], F.lower("made") == F.lower("low")], "left")
                  .select(table["kind"], "entity", "attempt",
                          ((F.col("place") > 1) | F.col("real").isNotNull()).alias("clash")))
        if judged.where("clash").isEmpty():
            return table.select("kind", "entity", "attempt")
        table = judged.groupBy("kind", "entity").agg(
            (F.max("attempt") + F.max(F.col("clash").cast("int"))).alias("attempt"))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text",
                 count_col: str | None = None) -> DataFrame:
    """The documents with every entity replaced; all else stays as it is.

    ``count_col`` names a column for the number of replaced entities. Null texts
    stay null, texts without entities stay equal, repeated rows stay repeated, and an
    empty table gives no rows. Numbers that fail the checksum of a card or an account,
    dates, versions and lists of numbers are no entities. Of a name behind a title,
    initials stay.
    """
    text = F.col(text_col)
    every = _taken_apart(text, lambda gaps, found: F.filter(F.flatten(found), lambda p: p["kind"] != PLAIN))
    entities = stored(docs.select(F.explode(every).alias("part"))
                      .select("part.kind", "part.entity").distinct(), "entities")
    moved = distinct_surrogates(entities, key).where("attempt > 0")
    columns, mark, later = docs.columns, "__text_mark", "__attempts"
    if moved.isEmpty():
        docs = docs.withColumn(later, F.lit(None).cast("map<string,int>"))
    else:
        name = F.concat_ws("\n", "kind", "entity")
        moved = moved.select(name.alias("name"), "attempt")
        per_text = stored(
            docs.select(F.md5(text).alias(mark), F.explode(F.array_distinct(F.transform(
                every, lambda p: F.concat_ws("\n", p["kind"], p["entity"])))).alias("name"))
            .distinct().join(moved, "name").groupBy(mark)
            .agg(F.map_from_entries(F.collect_list(F.struct("name", "attempt"))).alias(later)), "attempts")
        docs = docs.withColumn(mark, F.md5(text)).join(per_text, mark, "left")

    def replaced(part: Column) -> Column:
        attempt = F.coalesce(F.try_element_at(
            F.col(later), F.concat_ws("\n", part["kind"], part["entity"])), F.lit(0))
        return F.when(part["kind"] == PLAIN, part["form"]).otherwise(
            _spelled(surrogate(part["kind"], part["entity"], attempt, key), part["kind"], part["form"]))

    def joined(gaps: Column, found: Column) -> Column:
        return F.when(F.size(found) > 0, F.array_join(
            F.transform(gaps, lambda gap, k: F.concat(gap, F.coalesce(F.array_join(
                F.transform(F.get(found, k), replaced), " "), F.lit("")))), "")).otherwise(text)

    number = lambda found: F.coalesce(F.size(F.filter(found, lambda parts: parts[0]["kind"] != PLAIN)), F.lit(0))
    result = _taken_apart(text, lambda gaps, found: F.struct(
        joined(gaps, found).alias("text"), number(found).cast("long").alias("n")))
    out = docs.withColumn("__replaced", result)
    counted = [F.col("__replaced.n").alias(count_col)] if count_col else []
    return out.select(*(F.coalesce(F.col("__replaced.text"), text).alias(c) if c == text_col else F.col(f"`{c}`")
                        for c in columns), *counted)

"""Personal data and secrets in texts, replaced by surrogates.

Found are e-mail addresses, phone, card and social security numbers, IBANs, IP addresses, access keys,
passwords, and names of people that follow a title or a common given name, with all initials and
capitalised words that belong to them. Where a text has such a name, each part of it is also replaced
wherever else it stands alone. Each value gets a surrogate of the same kind, made from a secret key:
numbers and letters change, while separators, case, script, country codes and valid check digits stay,
and given names change to others of the same gender and script.

The same value gets the same surrogate in all documents, however it is written, and different values
get different ones: all surrogates of the corpus are compared, and one that is taken, or that is another
person's real value, is drawn again. Where a format is crowded, surrogates get longer until all differ.
Everything runs as DataFrame expressions.
"""

import hashlib
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.llm.storage import written
from plumetrace.session import read_table

# Session setting with the secret key. Those who know it can trace surrogates back.
KEY_SETTING = "spark.plumetrace.surrogateKey"
# So many surrogates of a value are drawn at its own length; each later one is longer by so many letters or digits.
DRAWS = 3
LONGER = 3

# Common given names, by gender and script.
GIVEN_NAMES = [
    "Alice Amelia Andrea Anna Anne Barbara Camille Carmen Caroline Charlotte Christine Claire Clara Claudia Elena "
    "Elizabeth Emily Emma Eva Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucia "
    "Maria Marie Martha Mary Monika Nancy Patricia Petra Rachel Rosa Sabine Sandra Sarah Silvia Sofia Sophie Susan Ursula",
    "Alexander Andreas Andrew Antonio Carlos Charles Christian Daniel David Diego Edward Felix Fernando Francisco Frank "
    "George Hans Henri Jack Jacques James Javier Jean John Jorge Joseph Juan Klaus Kevin Louis Luis Manuel Mark Martin "
    "Matthew Michael Miguel Nicolas Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William",
    "Александра Алина Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Людмила Мария "
    "Наталья Нина Ольга Светлана Татьяна Юлия",
    "Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил Николай Олег Павел "
    "Пётр Роман Сергей Фёдор Юрий",
]
TITLES = ("Mr Mrs Ms Miss Dr Prof Sir Herr Herrn Frau Monsieur Madame Mademoiselle Mme Señor Señora Señorita Sr Sra Don "
          "Doña Господин Госпожа")

# Lower-case words within names; and capitalised words that end a name, as in headings. A surname such as He or Du
# is one of these too: it counts right after a title or given name, but not where it stands alone.
PARTICLES = "af al av bin da das de del della den der di do dos du el ibn la le ten ter van vom von zu zum zur"
NO_NAMES = ("A About After Against Also An And Are As At Before But By Can Did For From Had Has Have He Her His How If In Into Is It Its "
            "Nor Not Of On Or Our Over She So Than That The Their Then They This To Under Was We Were What When Where Which Who Why Will "
            "With You Your Aber Als Am An Auf Aus Bei Das Dem Den Der Des Die Ein Eine Er Es Für Hat Ich Im Ist Mit Nach Nicht Oder Sie "
            "Sind Über Und Vom Von Vor War Wie Wir Wird Zu Zum Zur Au Aux Avec Ce Ces Dans De Des Du Elle En Est Et Il Je La Le Les Mais "
            "Nous Ou Par Pas Pour Que Qui Sur Un Une Vous Al Como Con Del El Ella Las Lo Los No Para Pero Por Se Sin Son Su Una Y "
            "А В Для Его Её Ему И Из К Как На Не Но О Он Она Они От По При С Что Это Я")

# Letters and digits change to others of the same row.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäèéêëìíîïòóôõöùúûü", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
             "αεηιουω", "βγδζθκλμνξπρστφχψ"]

_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?"
_START, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_CAPITALISED = rf"\p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}+(?:-\p{{L}}+)*+{_END}"
_GIVEN = "|".join(" ".join(GIVEN_NAMES).split())
_TITLE = rf"(?:(?:{'|'.join(TITLES.split())})\.? )++"
_INITIALS = r"(?:\p{Lu}(?:\. ?| ))*+"
_SURNAME = rf"{_INITIALS}(?:(?:{'|'.join(PARTICLES.split())}) )*+{_CAPITALISED}"
_FURTHER = rf"(?: (?!(?:{'|'.join(NO_NAMES.split())})(?![\p{{L}}\p{{N}}.])){_SURNAME})*+"
_NAME = rf"(?:{_TITLE}{_SURNAME}{_FURTHER}|(?:{_GIVEN})(?:-\p{{L}}+)*+ {_SURNAME}{_FURTHER})"
# A capitalised word or an initial of a name.
_NAME_PART = rf"{_START}(?:{_CAPITALISED}|\p{{Lu}}{_END})"
PRIVATE = _START + "(?:" + "|".join([
    r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.)+\p{L}{2,}",
    rf"(?=\p{{Lu}})(?:{_NAME}|"
    rf"AKIA[A-Z0-9]{{16}}|[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?){_END}",
    rf"(?=[pstaPSTA]){_SECRET_NAME}[^\s\"']{{6,}}",
    r"(?=\d)(?:(?:\d{1,3}\.){3}\d{1,3}|(?:\d[ -]?){12,18}\d|\d{3}-\d{2}-\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})" + _END,
    r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,5}" + _END,
    r"\(\d{3}\) ?\d{3}-\d{4}" + _END,
]) + ")"
# No country code begins another one, so that they end where they should in compact numbers too.
_COUNTRY_CODE = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
# What stays of a value: a country code, the mark of a key, the name of a secret; and an address's top domain.
_HEAD = rf"^(?:{_COUNTRY_CODE}|AKIA|{_SECRET_NAME})"
_TAIL = r"\.\p{L}+$"
_ADDRESS = r"^\d{1,3}(\.\d{1,3}){3}$"
_CARD = r"^\d{13,19}$"
_PERSON = rf"^{_NAME}$"


def _given_names(key: str) -> Column:
    """A map that gives each common given name, in lower case, another one of its gender and script, and each initial another letter."""
    pairs = []
    for group in GIVEN_NAMES + [" ".join(letters) for letters in ALPHABETS[1:]]:
        names = sorted(group.lower().split(), key=lambda name: hashlib.sha256(f"{key} {name}".encode()).digest())
        pairs += [f"{name}:{other}" for name, other in zip(names, names[1:] + names[:1])]
    return F.str_to_map(F.lit(",".join(pairs)))


def _passes(number: Column) -> Column:
    """Whether the check digit of a card number is right."""
    return F.call_function("luhn_check", number)


def with_identity(values: DataFrame) -> DataFrame:
    """Adds to rows (value) the part that changes, ``body``, what stays around it, and ``who`` is meant.

    ``who`` is the same however the value is written. Long numbers that no card can have are left out.
    """
    tail = F.when(F.col("value").contains("@"), F.regexp_extract("value", _TAIL, 0)).otherwise("")
    parts = values.withColumn("head", F.regexp_extract("value", _HEAD, 0)).withColumn("tail", tail)
    parts = parts.withColumn("body", F.expr("substring(value, length(head) + 1, length(value) - length(head) - length(tail))"))
    plain = F.when(F.col("body").rlike(_ADDRESS), F.col("body")).otherwise(F.regexp_replace("body", r"[^\p{L}\p{N}]", ""))
    return parts.withColumn("who", F.lower(plain)).filter((F.col("head") != "") | ~F.col("who").rlike(_CARD) | _passes(F.col("who")))


def draw(identities: DataFrame, key: str) -> DataFrame:
    """The surrogate ``name`` of each row (who, draw); another ``draw`` gives another one, from ``DRAWS`` on a longer one."""
    def drawn(at: Column, size: Column) -> Column:
        return F.pmod(F.xxhash64("digest", at), size).cast("int") + 1

    def other(letter: Column, at: Column) -> Column:
        same_row = F.lit(ALPHABETS[2])
        for letters in ALPHABETS:
            same_row = F.when(F.lit(letters).contains(letter), F.lit(letters)).otherwise(same_row)
        return F.substring(same_row, drawn(at, F.length(same_row)), F.lit(1))

    rows = identities.withColumn("digest", F.sha2(F.concat_ws(" ", F.lit(key), "who", "draw"), 256))
    longer = F.expr(f"rpad(who, length(who) + {LONGER} * greatest(draw - {DRAWS - 1}, 0), who)")
    rows = rows.withColumn("changed", F.array_join(F.transform(F.split(longer, ""), other), ""))
    unchecked = F.expr("concat(left(who, 1), substring(changed, 2, length(changed) - 2))")
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(unchecked, d.cast("string"))), _passes)
    highest = F.when(F.col("draw") < DRAWS, 254).otherwise(999)  # no host has the higher ones
    octets = F.array_join(F.transform(F.split("who", r"\."), lambda _, at: drawn(at, highest).cast("string")), ".")
    name = (F.when(F.col("who").rlike(_ADDRESS), octets)
            .when(F.col("who").rlike(_CARD) & _passes(F.col("who")), F.get(checked, F.lit(0)))
            .otherwise(F.coalesce(F.element_at(_given_names(key), F.col("who")), F.col("changed"))))
    return rows.select("who", "draw", name.alias("name"))


def different_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """A surrogate ``name`` for each of the different identities ``who``.

    A surrogate belongs to the smallest identity that drew it, and to none if it is a real value;
    others draw again, until none is left.
    """
    drawn = written(draw(identities.withColumn("draw", F.lit(0)), key), "surrogates")
    free = ~F.map_contains_key(_given_names(key), F.col("who"))  # given names are only exchanged among each other
    while True:
        claims = drawn.filter(free).select("name", F.struct(F.lit(1).alias("rank"), "who").alias("by"))
        real = drawn.select(F.col("who").alias("name"), F.struct(F.lit(0).alias("rank"), "who").alias("by"))
        taken = claims.union(real).groupBy("name").agg(F.min("by").alias("by"), F.count("*").alias("n")).filter("n > 1")
        again = written(drawn.filter(free).join(taken, "name").filter("by.rank = 0 OR by.who != who")
                        .select("who", (F.col("draw") + 1).alias("draw")), "draws")
        if again.isEmpty():
            return drawn.select("who", "name")
        drawn = written(drawn.join(again, "who", "left_anti").union(draw(again, key)), "surrogates")


def _written_like(body: str, name: str) -> Column:
    """Letters and digits of ``name`` with the case and the separators of ``body``; what is longer follows at the end."""
    def put(done: Column, letter: Column) -> Column:
        new = F.substring(name, done["used"] + 1, F.lit(1))
        new = F.when(letter == F.lower(letter), new).otherwise(F.upper(new))
        counts = letter.rlike(r"[\p{L}\p{N}]")
        return F.struct(F.concat(done["text"], F.when(counts, new).otherwise(letter)).alias("text"),
                        (done["used"] + counts.cast("int")).alias("used"))

    def with_rest(done: Column) -> Column:
        rest = F.substring(name, done["used"] + 1, F.length(name))
        return F.concat(done["text"], F.when(F.col(body) == F.upper(body), F.upper(rest)).otherwise(rest))

    return F.aggregate(F.split(body, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")), put, with_rest)


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """The ``surrogate`` of each of the different private values (value)."""
    known = written(with_identity(values), "values")
    named = known.join(different_surrogates(known.select("who").distinct(), key), "who")
    new = (F.when(F.col("who").rlike(_ADDRESS), F.col("name"))
           .when(F.map_contains_key(_given_names(key), F.col("who")), 
                 F.when(F.col("body") == F.upper("body"), F.upper("name")).otherwise(F.initcap("name")))
           .otherwise(_written_like("body", "name")))
    return named.select("value", F.concat("head", new, "tail").alias("surrogate"))


def _found(text: Column, pattern: Column) -> Column:
    return F.regexp_extract_all(text, pattern, F.lit(0))


def _name_parts(value: Column) -> Column:
    return _found(F.regexp_replace(value, rf"^{_TITLE}", ""), F.lit(_NAME_PART))


def _names(text: Column) -> Column:
    """The different parts of all names of people in a text, without initials, as alternatives of a pattern; longer ones first."""
    people = F.filter(_found(text, F.lit(PRIVATE)), lambda value: value.rlike(_PERSON))
    parts = F.filter(F.flatten(F.transform(people, _name_parts)), lambda part: (F.length(part) > 1) & ~part.isin(NO_NAMES.split()))
    return F.array_join(F.sort_array(F.array_distinct(parts), asc=False), "|")


def _pattern(names: Column) -> Column:
    """What to replace in a text with these ``names``: private values, and names that stand alone, in any case but lower."""
    alone = F.concat(F.lit(rf"{PRIVATE}|{_START}(?=\p{{Lu}})(?iu:"), names, F.lit(f"){_END}"))
    return F.when(names != "", alone).otherwise(F.lit(PRIVATE))


def _values(text: Column, pattern: Column) -> Column:
    """The different private values of a text; each part of a person's name is one of its own."""
    parts = lambda value: F.when(value.rlike(_PERSON), _name_parts(value)).otherwise(F.array(value))
    return F.array_distinct(F.flatten(F.transform(_found(text, pattern), parts)))


def _replaced(text: Column, pattern: Column, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` of each match in its place."""
    pieces = F.zip_with(F.split(text, pattern), _found(text, pattern), lambda before, match: F.concat(before, F.coalesce(new(match), F.lit(""))))
    return F.array_join(pieces, "")


def with_surrogates(documents: DataFrame, key: str | None = None, text: str = "text", count: str | None = None) -> DataFrame:
    """``documents`` with private values in column ``text`` replaced, and the number of different ones in a new column ``count``.

    Give a ``key``, or name one in the session by ``KEY_SETTING``, to get the same surrogates in every run. Without
    one a new key is drawn and forgotten, so that nobody can trace the surrogates back.
    Null texts stay null. Repeated rows and rows with a null id are treated like any other.
    """
    key = key or documents.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    text_key = F.sha1(text)
    with_names = documents.select(text_key.alias("text_key"), F.col(text).alias("text"), _names(F.col(text)).alias("names"))
    held = written(with_names.select("text_key", "names", F.explode_outer(_values(F.col("text"), _pattern(F.col("names")))).alias("value"))
                   .filter("value IS NOT NULL").distinct(), "private")
    by_value = written(surrogates(held.select("value").distinct(), key), "surrogates")
    by_text = written(held.join(by_value, "value").groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates"), F.first("names").alias("names")), "surrogates")

    joined = documents.join(by_text, text_key == by_text["text_key"], "left")
    known = by_text["surrogates"]
    surrogate = lambda value: F.coalesce(F.element_at(known, value), value)
    by_part = lambda value: F.when(value.rlike(_PERSON), _replaced(value, F.lit(_NAME_PART), surrogate)).otherwise(surrogate(value))
    new = F.when(known.isNotNull(), _replaced(documents[text], _pattern(by_text["names"]), by_part)).otherwise(F.col(text))
    columns = [new.alias(text) if c == text else documents[c] for c in documents.columns]
    if count:
        columns.append(F.coalesce(F.size(F.map_keys(known)), F.lit(0)).alias(count))
    return joined.select(columns)


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The text of every document with surrogates for private values, and how many different ones it has."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(documents, key, count="n_replaced")

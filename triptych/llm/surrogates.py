"""Replacing personal data and secrets by surrogates of the same type and format.

Detected values are e-mail addresses, phone numbers, card numbers, IPv4 addresses,
hexadecimal secrets, and names. A name is known by a title before it, and is then replaced
wherever the document has it, in full or in part. Each distinct value gets one surrogate in
the whole corpus, drawn with a secret key, so mentions that belong together still do.
A surrogate that another value has, or that the corpus itself holds, is drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm.stored import stored
from triptych.sources.storage import read_table

_LOCAL = r"[\p{L}0-9._%+\-]"
#: Phone numbers with an area code in brackets, with a country code after a plus, in groups of 3, 3 and 4 digits, and after a trunk zero.
_PHONES = (
    r"(?:(?<![\p{L}0-9+])\+?[0-9]{1,3}[ .\-]?)?+\([0-9]{2,5}\)[ .\-]?[0-9]{3,4}[ .\-]?[0-9]{3,4}(?![0-9])",
    r"(?<![\p{L}0-9+])\+[0-9](?:(?:[ .\-/]|[ .\-/]?\(|\)[ .\-/]?)?[0-9]){7,15}(?![0-9])",
    r"(?<![\p{L}0-9+]|[0-9][.\-])(?:[0-9]{1,3}[ .\-])?[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3}[ \-])[0-9]{4}(?![0-9]|[.\-][0-9])",
    r"(?<![\p{L}0-9+.]|[0-9][\-/])(?![0-9]{2}[ \-/][0-9]{2}[ \-/][0-9]{4}(?![0-9]))(?=0(?:[ \-/]?[0-9]){8,11}(?![0-9]))0[0-9]{1,4}(?:[ \-/][0-9]{2,8}){1,4}(?![0-9])",
)
#: What is found, in order; every pattern starts at a boundary, so a text is read once.
PATTERNS = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++@[\p{{L}}0-9\-]++(?:\.[\p{{L}}0-9\-]++)+",
    "secret": r"(?<![\p{L}0-9])(?=[a-fA-F]*+[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![\p{L}0-9])",
    "card": r"(?<![\p{L}0-9.])[0-9]{4}([ \-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\p{L}0-9])",
    "phone": "(?:" + "|".join(_PHONES) + ")",
    "address": r"(?<![\p{L}0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{L}0-9])",
    "woman": r"(?<=(?<!\p{L})(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|госпожа)\.? )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?+",
    "man": r"(?<=(?<!\p{L})(?:Mr|Herr|Herrn|Monsieur|Señor|Sr|Господин|господин)\.? )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?+",
}
#: Endings of given names by kind and script, after three syllables.
ENDINGS = {("woman", "latin"): ["a", "ia", "ina", "ella"], ("man", "latin"): ["o", "us", "ert", "in"],
           ("woman", "cyrillic"): ["а", "ия", "ина", "елла"], ("man", "cyrillic"): ["ий", "ов", "ерт", "ин"]}
#: Syllables of surnames and of e-mail addresses, by script.
SYLLABLES = {"latin": ["ba", "den", "fo", "gar", "hol", "kem", "lin", "mar", "nov", "pel", "ros", "sol", "tav", "ul", "ver", "zan"],
             "cyrillic": ["ба", "ден", "фо", "гар", "хол", "кем", "лин", "мар", "нов", "пел", "рос", "сол", "тав", "ул", "вер", "зан"]}
#: Draws after which a value's rank joins its surrogate, which ends all collisions.
DRAWS = 8

_ANY = "(?:" + "|".join(pattern.replace("([ \\-]?)", "(?<gap>[ \\-]?)").replace("\\1", "\\k<gap>") for pattern in PATTERNS.values()) + ")"


#: Every text with a name after a title has this.
_TITLED = r"(?:Mr|Ms|Miss|Frau|Madame|Mme|Se\x{F1}or|Sr|Herr|Monsieur|[Гг]оспо)[\p{L}]*+\.? \p{Lu}"
#: Every match has one of these; texts without them need no closer look.
_SIGN = rf"[0-9@]|{_TITLED}"


def _kind(mention: Column) -> Column:
    """The type of a mention; names keep theirs from the title before them."""
    digits = F.length(F.regexp_replace(mention, "[^0-9]", ""))
    return (F.when(mention.contains("@"), "email").when(mention.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "address").when(mention.rlike("^([0-9a-f]{32,}|[0-9A-F]{32,})$"), "secret")
            .when((digits == 16) & mention.rlike(r"^[0-9 \-]+$"), "card").when(mention.rlike("^[0-9+(]"), "phone").otherwise("name"))


def _pick(values: list[str], digest: Column, place: int) -> Column:
    """One of ``values`` by four hexadecimal digits of the digest."""
    number = F.conv(F.substring(digest, place, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, values)), number % len(values) + 1)


def _drawn(kind: Column, value: Column, key: str, draw: int) -> Column:
    """The surrogate of a normalised value: digits for numbers, the whole text for the rest."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, F.lit(str(draw))), 512)
    digits = F.translate(digest, "abcdef", "012345")
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    size = 3 + draw // 2  # later draws have longer words, of which more are free
    word = lambda place: F.when(cyrillic, F.concat(*[_pick(SYLLABLES["cyrillic"], digest, place + 4 * i) for i in range(size)])).otherwise(F.concat(*[_pick(SYLLABLES["latin"], digest, place + 4 * i) for i in range(size)]))
    number = lambda place: (F.conv(F.substring(digest, place, 4), 16, 10).cast("int") % 254 + 1).cast("string")
    given = lambda who: F.initcap(F.concat(word(5), F.when(cyrillic, _pick(ENDINGS[who, "cyrillic"], digest, 1)).otherwise(_pick(ENDINGS[who, "latin"], digest, 1))))
    return (F.when(kind == "email", F.concat(word(1), F.lit("."), F.substring(digits, 20, 4), F.lit("@"), word(30), F.lit(".example")))
            .when(kind == "address", F.concat_ws(".", number(1), number(5), number(9), number(13)))
            .when(kind == "secret", F.substring(F.repeat(digest, F.ceil(F.length(value) / 128).cast("int")), F.lit(1), F.length(value)))
            .when(kind == "woman", given("woman")).when(kind == "man", given("man")).when(kind == "surname", F.initcap(word(1)))
            .otherwise(F.substring(digits, F.lit(1), F.length(value))))


def _draw_distinct(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each row of ``values(kind, value)``, none twice within a kind and none that is itself a value."""
    settled, todo = None, values.withColumn("draw", F.lit(0))
    for draw in range(DRAWS + 1):
        drawn = todo.select("kind", "value", _drawn(F.col("kind"), F.col("value"), key, draw).alias("surrogate"))
        if draw == DRAWS:  # few names are left: number them
            drawn = drawn.withColumn("surrogate", F.concat("surrogate", F.lit("-"), F.conv(F.substring(F.sha2("value", 256), 1, 15), 16, 36)))
        taken = values.select("kind", F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).join(taken, ["kind", "surrogate"], "left_anti")
        fresh = first.select("kind", "value", "surrogate")
        settled = stored(fresh if settled is None else settled.unionByName(fresh), "surrogates")
        todo = values.join(settled, ["kind", "value"], "left_anti")
        if todo.isEmpty():
            break
    return settled


#: A mention with its digits replaced, one by one, by those of ``surrogate``.
_FILLED = """aggregate(split(mention, ''), struct('' AS done, 1 AS at), (a, c) -> if(c BETWEEN '0' AND '9',
    struct(concat(a.done, substring(surrogate, a.at, 1)) AS done, a.at + 1 AS at), struct(concat(a.done, c) AS done, a.at AS at)), a -> a.done)"""


def _surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """``mention, who, replacement`` for distinct ``mentions(mention, who)``.

    ``who`` tells whose name it is, after ``given`` if the mention is a given name alone.
    """
    numbers = F.col("kind").isin("phone", "card")
    typed = mentions.withColumn("kind", _kind(F.col("mention")))
    digits = F.regexp_replace("mention", "[^0-9]", "")
    # a number is the same with and without the country code 1
    plain = typed.where("kind <> 'name'").withColumn("value", F.when(numbers, F.regexp_replace(digits, "^1([0-9]{10})$", "$1")).otherwise(F.lower("mention")))
    # a name is replaced word by word, so that a surname alone still belongs to the full name
    words = typed.where("kind = 'name'").select("mention", "who", F.posexplode(F.split("mention", " ")).alias("place", "value"), F.size(F.split("mention", " ")).alias("n"))
    words = words.withColumn("kind", F.when(F.col("who").startswith("given "), F.substring_index("who", " ", -1)).when(F.col("place") == F.col("n") - 1, "surname").otherwise(F.col("who")))
    drawn = _draw_distinct(stored(plain.select("kind", "value").unionByName(words.select("kind", "value")).distinct(), "values"), key)
    shown = F.when(numbers, F.expr(_FILLED)).when(F.col("mention") == F.upper("mention"), F.upper("surrogate")).otherwise(F.col("surrogate"))
    named = words.join(drawn, ["kind", "value"]).groupBy("mention", "who").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("parts"))
    filled = plain.join(drawn, ["kind", "value"]).withColumn("surrogate", F.when(numbers & (F.length(digits) > F.length("value")), F.concat(F.lit("1"), "surrogate")).otherwise(F.col("surrogate")))
    return filled.select("mention", "who", shown.alias("replacement")).unionByName(
        named.select("mention", "who", F.array_join("parts.surrogate", " ").alias("replacement")))


def replace_personal_data(documents: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace personal data in the texts of ``documents(doc_id, text)``; all rows stay.

    ``key`` is the secret that draws depend on; the same key gives the same surrogates for
    the same corpus. Adds ``n_replaced``, the number of mentions replaced. Null texts stay
    null with 0 mentions. Repeated rows get equal texts. Of the other columns, those named
    in ``keep`` are returned, too.
    """
    documents = documents.select("doc_id", "text", *keep)
    has_any = F.coalesce(F.col("text").rlike(_SIGN) & F.col("text").rlike(_ANY), F.lit(False))
    clean = documents.where(~has_any).withColumn("n_replaced", F.lit(0).cast("long"))
    after = lambda kind: F.when(F.col("text").rlike(_TITLED), F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))).otherwise(F.array().cast("array<string>"))
    marked = documents.where(has_any).withColumns({"women_": after("woman"), "men_": after("man")})
    # a document's names are searched for by a pattern of its own, full names first
    names = F.concat("women_", "men_")
    word = lambda place: lambda name: F.element_at(F.split(name, " "), place)
    parts = F.array_distinct(F.concat(F.filter(names, lambda name: name.contains(" ")), F.transform(names, word(1)), F.transform(names, word(-1))))
    own = F.concat(F.lit(rf"{_ANY}|(?<!\p{{L}})(?:"), F.array_join(parts, "|"), F.lit(r")(?!\p{L})"))
    marked = marked.withColumn("pattern_", F.when(F.size(names) > 0, own).otherwise(F.lit(_ANY)))
    text_id = F.xxhash64("text", F.reverse("text"))
    mention = F.col("mention")
    who = (F.when(F.array_contains("women_", mention), "woman").when(F.array_contains("men_", mention), "man").when(F.array_contains(F.transform(names, word(-1)), mention), "")
           .when(F.array_contains(F.transform("women_", word(1)), mention), "given woman").otherwise("given man"))
    texts = marked.select(text_id.alias("text_id"), "women_", "men_", F.posexplode(F.regexp_extract_all("text", F.col("pattern_"), F.lit(0))).alias("place", "mention"))
    mentions = stored(texts.select("text_id", "place", "mention", F.when(_kind(mention) == "name", who).otherwise("").alias("who")), "mentions")
    replaced = mentions.join(_surrogates(mentions.select("mention", "who").distinct(), key), ["mention", "who"])
    lists = replaced.groupBy("text_id").agg(F.array_sort(F.collect_set(F.struct("place", "replacement"))).alias("found"))
    between = F.split("text", F.col("pattern_"), -1)
    joined = F.concat_ws("", F.flatten(F.zip_with(between, F.col("found.replacement"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))
    done = marked.withColumn("text_id_", text_id).join(lists.withColumnRenamed("text_id", "text_id_"), "text_id_")
    return clean.unionByName(done.withColumn("text", joined).withColumn("n_replaced", F.size("found").cast("long")).drop("text_id_", "found", "women_", "men_", "pattern_"))


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table with surrogates for personal data."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), key="documents").select("doc_id", "text", "n_replaced")

"""Replace personal data in texts by made-up values of the same kind.

E-mail and network addresses, telephone and card numbers and secret keys are
found by their form. People are found where a text gives them a title or a known
given name before the surname; from then on every mention of any of their names
in that text counts, before and after. Each value gets a surrogate drawn with a
secret key: the same value has the same one everywhere, whatever its
punctuation or case, so texts still tell who is who. Surrogates keep the kind
and the format; given names keep gender and script, surnames the script.

Two values must not end up alike. All distinct values are gathered once, their
surrogates compared with each other and with the values themselves, and those
that clash draw again. Most documents need no lookup for that: the first draw is
computed in place, and only documents with redrawn values are joined to them.

Not found are people whom a text never names that way, such as a surname alone
or after an unknown given name, telephone numbers written as one run of digits
without a plus sign, and passwords.

All of it runs as Spark expressions.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read_table, stored
from quotelake.llm.givennames import EVERYDAY, GIVEN_NAMES, MONTHS
from quotelake.sources.workspace import new_run_folder

TITLES = (
    *"Mr Mrs Ms Miss Mx Dr Prof Professor Sir Herr Frau Monsieur Madame Mme Mlle Señor Señora Sra Signor Signora".split(),
    *"Господин Госпожа".split(),
)
#: Words that stand before surnames and stay.
PARTICLES = "von van der den de del della di da dos du la le zu ter al el bin ibn".split()
#: Capitalised words that are no surnames: a given name before one of them stands alone.
NO_SURNAMES = (
    *"A About After All Also Am An And Are As At Be Because Been Before But By Can Could Did Do Does For From Had Has Have He Her".split(),
    *"His How I If In Into Is It Its May More Must My No Not Of On Or Our Out She Should So Some Than That The Their Then There These".split(),
    *"They This To Up Was We Were What When Where Which Who Why Will With Would You Your".split(),
    *"Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February April June July September October November December".split(),
    *"Aber Als Am Auch Auf Aus Bei Das Dass Dem Des Die Ein Eine Er Es Für Hat Ich Im Ist Mit Nicht Oder Sich Sie Sind Und Vom War".split(),
    *"Wie Wir Wird Zum Zur Au Aux Avec Ce Ces Dans Elle Est Et Il Ils Les Mais Ne Nous Ou Par Pas Pour Qui Que Sur Un Une Vous".split(),
    *"Como Con En Era Los Las Más Muy Para Pero Por Se Sin Son Su Sus Una Y Che È E Non Per Sono И В На Не Он Она Что Это".split(),
)
#: Beginnings, middles and ends of surnames, by script.
SYLLABLES = {
    "latin": "bar dor fen gal hol kar lin mar nor pel ros sal tam ver wen zor".split(),
    "cyrillic": "бар вол гор дем зар кар лин мар нов пет рос сав тар фил хар чер".split(),
}



def any_of(words: Iterable[str]) -> str:
    """Expression for any of ``words`` that reads common beginnings once, so its time hardly grows with their number."""
    groups: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        groups.setdefault(word[:1], []).append(word[1:])
    # Longer words come first, the end of a word last.
    ends = groups.pop("", None)
    parts = [first + (any_of(rest) if len(rest) > 1 else rest[0]) for first, rest in groups.items()]
    return f"(?:{'|'.join(parts + [''] * (ends is not None))})"


_ALL_GIVEN = [n for row in GIVEN_NAMES for n in row]
_GIVEN = any_of(_ALL_GIVEN)
_GAP = r"(?:[ \t\u00A0]{1,3}|\r?\n)"
_END = r"(?![\p{L}\p{M}\p{N}])"
#: One word of a name, such as Smith, McDonald or O'Brien.
_WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++"
_DATED = r"(?<!(?:[Ii]n|[Oo]f|[Bb]y|[Ss]ince|[Uu]ntil|[Ll]ast|[Nn]ext|[Tt]his|[Ee]arly|[Ll]ate|[Mm]id|[Oo]n|[Dd]uring|\d|\d\.) )"
_FIRST = rf"(?:{any_of(set(_ALL_GIVEN) - set(MONTHS))}|{_DATED}{any_of(MONTHS)}){_END}(?:-{_WORD})?"
_LAST = rf"(?:(?i:{any_of(PARTICLES)}){_GAP}){{0,3}}(?!{any_of(NO_SURNAMES)}{_END}){_WORD}(?:-{_WORD})*"
_LOUD = rf"{any_of(n.upper() for n in set(_ALL_GIVEN) - set(EVERYDAY))}{_END}"
_LOUD_LAST = rf"(?!{any_of(n.upper() for n in NO_SURNAMES)}{_END})(?:\p{{Lu}}['’])?\p{{Lu}}{{2,}}+{_END}"
#: People by full name or title: given names, initials and up to two surnames.
PEOPLE = (
    rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?=\p{{Lu}})(?:"
    rf"(?:{any_of(TITLES)}{_END}\.?{_GAP}(?:{_FIRST}{_GAP})*|(?:{_FIRST}{_GAP})+)(?:\p{{Lu}}\.{_GAP}?)*{_LAST}(?:{_GAP}{_LAST})?"
    rf"|(?:{_LOUD}{_GAP})+(?:\p{{Lu}}\.{_GAP}?)*{_LOUD_LAST}(?:-{_LOUD_LAST})*)"
)
_CARD = (
    r"(?:\d{4}(?<c>[ -]?)\d{4}\k<c>\d{4}\k<c>\d{4}"
    r"|3[47]\d\d(?<a>[ -]?)\d{6}\k<a>\d{5}"
    r"|3(?:0[0-5]|[68]\d)\d(?<d>[ -]?)\d{6}\k<d>\d{4})"
)
#: Numbers and hexadecimal keys; the first look saves trying them where a word starts with another letter.
_NUMBERS = (
    r"(?=[\d+(a-fA-F])(?:"
    r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)"
    r"|\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|\(\d{3}\)[ -]?\d{3}[ .-]\d{4}(?!\d)"
    r"|(?:1[ .-])?\d{3}(?<p>[ .-])\d{3}\k<p>\d{4}(?![\p{L}\p{N}]|[.-]\d)"
    # With the zero of a long-distance call: 030 12345678, 020 7946 0958, 01 23 45 67 89.
    r"|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4}(?![\p{L}\p{N}]|[.-]\d)"
    r"|0[1-9](?<f>[ .-])\d\d(?:\k<f>\d\d){3}(?![\p{L}\p{N}]|[.-]\d)"
    rf"|{_CARD}(?![\p{{L}}\p{{N}}])"
    r"|(?=[a-fA-F]{0,40}\d)[0-9a-fA-F]{32,128}(?![\p{L}\p{N}]))"
)
#: Beginnings that services give their keys.
_ISSUED = r"(?:[prs]k[-_](?:live[-_]|test[-_]|proj[-_])?|gh[oprsu]_|github_pat_|glpat-|xox[abeoprs]-|AKIA|ASIA|AIza|eyJ|hf_|npm_|SG\.)"
#: Other keys: with a known beginning, after a word such as "token", or long with digits here and there.
_KEYS = (
    r"(?=[A-Za-z0-9_+/=~.-]{16})(?:"
    rf"{_ISSUED}(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{{16,}}+(?:\.[A-Za-z0-9_-]{{10,}}+)*"
    r"|(?<=(?:[Kk]ey|KEY|[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Bb]earer)[\"']?\s{0,2}[:= ]\s{0,2}[\"']?)"
    r"(?=[A-Za-z_+/=~-]*\d)(?=[0-9_+/=~-]*[A-Za-z])[A-Za-z0-9_+/=~-]{16,}+"
    r"|(?=[A-Za-z0-9]{24})(?:(?:[A-Za-z]*+\d++){3}|(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])(?:[A-Za-z]*+\d++){2})[A-Za-z0-9]*+(?![\p{L}\p{N}]))"
)
_EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
#: Everything that is replaced but names, in one expression. Each value starts at a word's start.
PATTERN = rf"(?<![\p{{L}}\p{{N}}._%+@-])(?:{_EMAIL}|{_NUMBERS}|{_KEYS})"


def pattern_for(text: Column) -> Column:
    """What to replace in ``text``: ``PATTERN``, and each mention of the people it names anywhere."""
    people = F.array_join(F.regexp_extract_all(text, F.lit(PEOPLE), F.lit(0)), " ")
    words = F.array_except(F.regexp_extract_all(people, F.lit(_WORD), F.lit(0)), F.array(*map(F.lit, TITLES)))
    spellings = F.array_distinct(F.concat(words, F.transform(words, F.upper), F.transform(words, F.initcap)))
    # In falling order a longer name comes before its own beginning.
    names = F.array_join(F.sort_array(spellings, asc=False), "|")
    mention = F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{M}\p{N}_@])(?=\p{Lu})(?:"), names, F.lit(r")(?![\p{L}\p{M}\p{N}_@])"))
    return F.when(F.size(words) > 0, mention).otherwise(F.lit(PATTERN))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` has it."""
    return F.transform(F.array(value), use)[0]


def kind_of(value: Column) -> Column:
    return (
        F.when(value.rlike(f"^{_WORD}$"), F.when(F.initcap(value).rlike(f"^{_GIVEN}$"), "given").otherwise("surname"))
        .when(F.contains(value, F.lit("@")), "email")
        .when(value.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "ip")
        .when(value.rlike(f"^{_CARD}$"), "card")
        .when(value.rlike(r"^[+(\d][\d ()./-]{5,30}$"), "phone")
        .when(value.rlike(r"^[0-9a-fA-F]{32,128}$"), "secret")
        .otherwise("key")
    )


def plain_form(value: Column, kind: Column) -> Column:
    """What is equal in all spellings of a value: lower case, and numbers without punctuation. Case counts in keys."""
    return (
        F.when(kind.isin("phone", "card"), F.regexp_replace(value, "[^0-9+]", ""))
        .when(kind == "key", value)
        .otherwise(F.lower(value))
    )


def _fill(pattern: Column, letters: Column, digits: Column) -> Column:
    """``pattern`` with each letter and digit replaced by the next of ``letters`` and ``digits``."""
    state = F.struct(F.lit(0).alias("i"), F.lit("").alias("out"))

    def step(s: Column, c: Column) -> Column:
        at = F.pmod(s["i"], F.lit(100)) + 1
        digit, letter = c.rlike(r"\p{N}"), c.rlike(r"\p{L}")
        put = F.when(digit, F.substring(digits, at, F.lit(1))).when(letter, F.substring(letters, at, F.lit(1))).otherwise(c)
        return F.struct((s["i"] + (digit | letter).cast("int")).alias("i"), F.concat(s["out"], put).alias("out"))

    return F.aggregate(F.split(pattern, ""), state, step)["out"]


def _with_check_digit(digits: Column) -> Column:
    """``digits`` and the last one that card numbers have to let errors show."""
    n = F.length(digits)

    def weigh(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), weigh)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def draw(kind: Column, plain: Column, attempt: Column, key: str) -> Column:
    """Plain form of the surrogate for a value; every attempt gives another."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, plain, attempt.cast("string")), 512)
    return _once(seed, lambda h: _drawn(h, kind, plain, attempt))


def _drawn(h: Column, kind: Column, plain: Column, attempt: Column) -> Column:
    digits = F.translate(h, "abcdef", "123456")
    letters = F.translate(h, "0123456789", "ghijklmnop")
    mixed = F.translate(F.base64(F.encode(h, "utf-8")), "0123456789+/=", "qRsTuVwXyZ")
    issued = F.regexp_extract(plain, f"^{_ISSUED}", 0)

    def number(i: int) -> Column:
        return F.conv(F.substring(h, 4 * i + 1, 4), 16, 10).cast("int")

    def surname(script: str) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script]))
        # Later attempts have more syllables to choose from, so there is always a free name.
        places = F.sequence(F.lit(1), F.lit(3) + attempt)
        part = F.transform(places, lambda i: F.element_at(parts, F.conv(F.substring(h, i, F.lit(1)), 16, 10).cast("int") + 1))
        return F.array_join(part, "")

    address = F.concat(
        _fill(F.substring_index(plain, "@", 1), letters, digits), F.lit("@mail"), F.substring(h, 101, 8), F.lit(".example.com")
    )
    return (
        F.when(kind == "email", address)
        .when(kind == "ip", F.concat_ws(".", number(0) % 223 + 1, *(number(i) % 256 for i in (1, 2, 3))))
        # Shorter card numbers are told by their first two digits.
        .when(
            kind == "card",
            _once(
                F.when(F.length(plain) == 16, F.substring(digits, 1, 15))
                .otherwise(F.concat(F.substring(plain, 1, 2), F.substring(digits, F.lit(1), F.length(plain) - 3))),
                _with_check_digit,
            ),
        )
        # The sign and the first digit, which tell the region, stay; so does the zero of a long-distance call.
        .when(
            kind == "phone",
            F.when(F.startswith(plain, F.lit("+")), F.concat(F.substring(plain, 1, 2), F.substring(digits, F.lit(1), F.length(plain) - 2)))
            .when(F.startswith(plain, F.lit("0")), F.concat(F.lit("0"), F.substring(digits, F.lit(1), F.length(plain) - 1)))
            .otherwise(F.substring(digits, F.lit(1), F.length(plain))),
        )
        .when(kind == "secret", F.substring(h, F.lit(1), F.length(plain)))
        .when(kind == "key", F.concat(issued, _fill(F.substring(plain, F.length(issued) + 1, F.length(plain)), mixed, digits)))
        .when(plain.rlike(r"\p{IsCyrillic}"), surname("cyrillic"))
        .otherwise(surname("latin"))
    )


def given_names(key: str) -> Column:
    """Map from each given name to the next of its row, in an order that depends on the key."""
    names, others = [], []
    for row in GIVEN_NAMES:
        order = sorted(row, key=lambda n: hmac.new(key.encode(), n.encode(), hashlib.sha256).digest())
        names += order
        others += order[1:] + order[:1]
    return F.map_from_arrays(F.split(F.lit(" ".join(names)), " "), F.split(F.lit(" ".join(others)), " "))


def dress(value: Column, kind: Column, surrogate: Column) -> Column:
    """``surrogate`` in the spelling of ``value``."""
    return (
        F.when(kind.isin("phone", "card"), _fill(value, F.lit(""), F.regexp_replace(surrogate, "[^0-9]", "")))
        .when((F.upper(value) == value) & (F.lower(value) != value), F.upper(surrogate))
        .when(kind == "surname", F.initcap(surrogate))
        .when((kind == "key") & (F.lower(value) == value), F.lower(surrogate))
        .otherwise(surrogate)
    )


def redrawn(values: DataFrame, key: str) -> DataFrame:
    """``kind, plain, attempt`` of the distinct ``values`` (kind, plain) whose first surrogate is taken.

    A surrogate belongs to the value that drew it at the earliest attempt, of
    equals to the first in order; a value of the corpus belongs to itself. The
    others draw again until no two are alike.
    """
    drawn = values.withColumn("attempt", F.lit(0))
    itself = values.select("kind", F.col("plain").alias("_drawn"), "plain", F.lit(-1).alias("attempt"))
    while True:
        claims = drawn.select("kind", draw(F.col("kind"), F.col("plain"), F.col("attempt"), key).alias("_drawn"), "plain", "attempt")
        owners = claims.unionByName(itself).groupBy("kind", "_drawn").agg(F.min(F.struct("attempt", "plain")).alias("_owner"))
        judged = claims.join(owners, ["kind", "_drawn"])
        lost = F.struct("attempt", "plain") != F.col("_owner")
        after = stored(judged.select("kind", "plain", (F.col("attempt") + lost.cast("int")).alias("attempt"), lost.alias("_lost")))
        drawn = after.drop("_lost")
        if after.where("_lost").isEmpty():
            return drawn.where("attempt > 0")


def replace_personal_data(docs: DataFrame, key: str = "surrogates") -> DataFrame:
    """``docs`` with surrogates in ``text``, and their number in a new column ``n_replaced``.

    ``key`` is the secret that surrogates are drawn with. Texts are searched
    whole; null texts stay null. Rows that share a ``doc_id``, or have none, are
    each handled by their own text.
    """
    text = F.coalesce("text", F.lit(""))
    searched = docs.withColumn("_pattern", pattern_for(text))
    found = F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))
    seen = searched.select("doc_id", F.explode(F.array_distinct(found)).alias("_value"))
    seen = seen.withColumn("kind", kind_of(F.col("_value")))
    seen = stored(seen.select("doc_id", "kind", plain_form(F.col("_value"), F.col("kind")).alias("plain")).distinct())
    values = seen.where("kind <> 'given'").select("kind", "plain").distinct()
    again = redrawn(values, key)
    looked_up = (
        seen.join(again, ["kind", "plain"])
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "plain"), "attempt"))).alias("_attempts"))
    )
    # Read back from a file, its size is known: Spark broadcasts it if small and shuffles otherwise.
    path = new_run_folder(docs.sparkSession, "surrogates")
    looked_up.write.parquet(path)
    looked_up = docs.sparkSession.read.schema(looked_up.schema).parquet(path)
    names = given_names(key)

    def drawn(value: Column, kind: Column, plain: Column) -> Column:
        attempt = F.coalesce(F.try_element_at(F.col("_attempts"), F.concat_ws("|", kind, plain)), F.lit(0))
        return _once(
            F.when(kind == "given", names[F.initcap(value)]).otherwise(draw(kind, plain, attempt, key)),
            lambda new: dress(value, kind, new),
        )

    def surrogate(value: Column) -> Column:
        return _once(kind_of(value), lambda kind: _once(plain_form(value, kind), lambda plain: drawn(value, kind, plain)))

    between = F.split("text", F.col("_pattern"), -1)
    pieces = F.zip_with(between, F.transform("_found", surrogate), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    text = F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    joined = searched.withColumn("_found", found).join(looked_up, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.withColumns({"text": text, "n_replaced": F.size("_found")}).select(
        *(c for c in docs.columns if c != "n_replaced"), "n_replaced"
    )


def anonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs).select("doc_id", "text", "n_replaced")

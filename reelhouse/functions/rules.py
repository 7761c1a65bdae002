"""Validation rules as boolean Columns, and the named rule sets (profiles) built from them.

Each rule is a plain expression evaluated by the JVM over a whole table; a rule set is a dict
of flag columns.  ``flag`` wraps a rule so that NULL (unknown) counts as failing, which is what
a filter needs; the warehouse's delete rule keeps the three-valued logic on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.scalars import integer_text
from reelhouse.schemas import EVENT_TYPES, VIDEO_COLUMNS

# Word characters for the e-mail boundaries: Unicode letters, digits and underscore.
_WORD = r"[\p{L}\p{N}_]"
# A word boundary spelled out, so it means the same on every JVM.
_BOUNDARY = rf"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"

# E-mail pattern of the user file checks; the bar inside the last class is a literal character.
EMAIL_BODY = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"
# Warehouse e-mail pattern; its third dot is any character except a line feed.
EMAIL_LOOSE = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[^\n][A-Za-z]{2,6}"
# Warehouse URL pattern; the dot after www is any character except a line feed and the final
# boundary is an ASCII word boundary (the character before it is always a letter).
URL_PATTERN = (r"(http|https)://(www[^\n])?[a-zA-Z0-9@:%._+~#?&/=]{2,256}\.[a-z]{2,6}"
               r"(?![A-Za-z0-9_])")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(rule: Column) -> Column:
    """A rule as a never-NULL flag: unknown fails."""
    return F.coalesce(rule, F.lit(False))


def rule_non_empty(c: str | Column) -> Column:
    """Not the empty string; no trimming, so a single space passes."""
    return _col(c) != F.lit("")


def email_search(c: str | Column) -> Column:
    """Some substring of the value is an e-mail address bounded by word boundaries."""
    return _col(c).rlike(_BOUNDARY + EMAIL_BODY + _BOUNDARY)


def email_full(c: str | Column) -> Column:
    """The whole value is an e-mail address that starts and ends with a word character."""
    return _col(c).rlike(rf"\A(?={_WORD}){EMAIL_BODY}(?<={_WORD})\z")


def email_loose(c: str | Column) -> Column:
    """The warehouse check: some substring matches the loose pattern."""
    return _col(c).rlike(EMAIL_LOOSE)


def rule_binary_flag(c: str | Column) -> Column:
    """Exactly the text '0' or '1'."""
    return _col(c).isin("0", "1")


def rule_binary_number(c: str | Column) -> Column:
    """The number 0 or 1."""
    return _col(c).isin(0, 1)


def rule_event_type(c: str | Column, types: list[str] | None = None) -> Column:
    """One of the known event types, compared exactly (case and spaces matter)."""
    return _col(c).isin(*(types or EVENT_TYPES))


def rule_url_prefix(c: str | Column) -> Column:
    return _col(c).startswith("http")


def rule_url_pattern(c: str | Column) -> Column:
    return _col(c).rlike(URL_PATTERN)


def rule_integral(c: str | Column) -> Column:
    """The number (or its text) has no fractional part: '12' and '12.0' pass."""
    return _col(c).cast("string").rlike(r"\A *[+-]?[0-9]+(\.0*)? *\z")


def rule_castable(c: str | Column) -> Column:
    """The text is a 64-bit integer, surrounding spaces allowed."""
    return integer_text(c).isNotNull()


def with_country_flag(df: DataFrame, codes: DataFrame, country: str = "country",
                      out: str = "country_ok", code: str = "code") -> DataFrame:
    """Add a never-NULL flag: the country equals one of ``codes`` (case-sensitive).

    The code list is a left-joined distinct key set, so repeated codes cannot multiply rows;
    the planner broadcasts it when its measured size is under the broadcast threshold and
    shuffles otherwise.
    """
    marks = codes.select(F.col(code).alias("__code")).where(F.col("__code").isNotNull()) \
        .distinct().withColumn("__known", F.lit(True))
    joined = df.join(marks, df[country] == marks["__code"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__known"), F.lit(False))) \
        .drop("__code", "__known")


def user_flags(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Every user rule of the three profiles as never-NULL flags, plus one flag per profile.

    standard: names, e-mail ``search``, listed country, subscription '0'/'1'.
    strict: the same with e-mail ``full``.
    warehouse: id, names and country present; e-mail NULL or ``loose``; subscription NULL or
    '0'/'1'.  Empty names and unknown countries pass there.
    """
    flagged = with_country_flag(df, codes)
    flagged = flagged.withColumns({
        "names_ok": flag(rule_non_empty("fname") & rule_non_empty("lname")),
        "email_search": flag(email_search("email")),
        "email_full": flag(email_full("email")),
        "email_loose": flag(email_loose("email")),
        "subscription_ok": flag(rule_binary_flag("subscription")),
    })
    return flagged.withColumns({
        "standard_ok": F.col("names_ok") & F.col("email_search") & F.col("country_ok")
        & F.col("subscription_ok"),
        "strict_ok": F.col("names_ok") & F.col("email_full") & F.col("country_ok")
        & F.col("subscription_ok"),
        "warehouse_ok": F.coalesce(~warehouse_delete_condition(), F.lit(True)),
    })


def warehouse_delete_condition() -> Column:
    """The warehouse's DELETE predicate over user columns, in three-valued logic.

    TRUE deletes the row; NULL (a NULL e-mail or subscription) keeps it, as a SQL DELETE does.
    """
    return (F.col("id").isNull() | F.col("fname").isNull() | F.col("lname").isNull()
            | ~email_loose("email") | F.col("country").isNull()
            | ~rule_binary_flag("subscription"))


def video_flags(df: DataFrame) -> DataFrame:
    """Every video rule of both profiles as never-NULL flags.

    basic: no NULL column, URL starts with 'http', private 0 or 1.
    warehouse: id, name and url present, time and creator castable to integers, URL pattern,
    private 0 or 1.
    """
    flagged = df.withColumns({
        "no_nulls": _all_present(VIDEO_COLUMNS),
        "url_prefix": flag(rule_url_prefix("url")),
        "url_pattern": flag(rule_url_pattern("url")),
        "private_ok": flag(rule_binary_number("private")),
        "time_castable": flag(rule_castable("creation_timestamp")),
        "creator_castable": flag(rule_castable("creator_id")),
    })
    return flagged.withColumns({
        "basic_ok": F.col("no_nulls") & F.col("url_prefix") & F.col("private_ok"),
        "warehouse_ok": _all_present(["id", "name", "url"]) & F.col("time_castable")
        & F.col("creator_castable") & F.col("url_pattern") & F.col("private_ok"),
    })


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond

"""Format-preserving pseudonyms for personal numbers, addresses and dates in texts.

Values that pass the checks of their kind are replaced by others of the same format, through
a keyed Feistel network: card and bank account numbers stay valid ones of the same length and
spacing, dates stay dates, network addresses stay addresses. A pseudonym depends on the value
and the key alone. Equal values get equal pseudonyms in all documents, whatever stands beside
them, and different values never share one, so links between documents survive. Whoever holds
the key can undo it. Numbers that fail their check, such as a long number with a wrong check
digit, are no personal data and stay.

Everything is SQL over whole columns: a text is cut at its candidates, each candidate is
turned into its pseudonym, and the parts are put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.corpus import DOCUMENT_COLUMNS, read_table

ROUNDS = 8

# Candidates by kind. A digit, letter or mark next to a candidate would make it part of
# something longer. Repeats have an upper bound, so long runs cost linear time.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
PHONE = (
    r"(?<![0-9A-Za-z.+-])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9A-Za-z]|[-.][0-9])"
    r"|(?<![0-9A-Za-z.+-])0[1-9][0-9]{1,2}[ /-][0-9]{6,8}(?![0-9A-Za-z]|[ /.-][0-9])"
)
ADDRESS = r"(?<![0-9A-Za-z.-])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z]|[-.][0-9])"
# Addresses of version 6 as given to networks: 2000::/3, fc00::/7 and fe80::/10.
HEX = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = (
    rf"(?<![0-9A-Za-z:.])[23fF][0-9A-Fa-f]{{3}}(?:(?::{HEX}){{7}}|(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![0-9A-Za-z:])"
)
# A date may go on with a time of day, as in 2001-02-03T04:05.
DATE = (
    r"(?<![0-9A-Za-z./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4})"
    r"(?!(?!T[0-9]{2}:)[0-9A-Za-z]|[-./][0-9])"
)
# Social security numbers of the United States; these areas, groups and serials are never given out.
SECURITY = r"(?<![0-9A-Za-z.+-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z]|[-.][0-9])"
# Length of international bank account numbers by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "PT",
    26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM", 28: "AL|AZ|CY|DO|GT|HU|LB|PL", 29: "BR|PS|QA|UA", 30: "JO|KW|MU", 31: "MT",
}
ACCOUNT = (
    "(?<![0-9A-Za-z])(?:"
    + "|".join(f"(?:{c})[0-9]{{2}}(?: ?[0-9A-Z]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items())
    + ")(?![0-9A-Za-z])"
)

# Groups of digits in a row, of which some may be card numbers and others stand beside them.
GROUP = r"[0-9]{1,19}+(?![0-9A-Za-z]|[.][0-9]|(?:-[0-9]{1,19}+){1,8}+(?:[0-9A-Za-z]|[.][0-9]))"
CARDS = (
    rf"(?<![0-9A-Za-z+])(?<![0-9][.])(?=[0-9](?:[ -]?[0-9]){{12}}){GROUP}"
    rf"(?:[ -](?!{EMAIL}|{DATE}|{PHONE}|{SECURITY}){GROUP})*+"
)
CANDIDATE = "|".join((EMAIL, DATE, ADDRESS, LONG_ADDRESS, PHONE, SECURITY, ACCOUNT, CARDS))

# How card numbers of the large issuers begin and are spaced.
CARD_IN_FOURS = (
    "^(?:4[0-9]{3}|5[1-5][0-9]{2}|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720|6011|64[4-9][0-9]|6[25][0-9]{2}"
    "|352[89]|35[3-8][0-9])(?: [0-9]{4}){3}$"
)
CARD_IN_THREE = "^(?:3[47][0-9]{2} [0-9]{6} [0-9]{5}|3(?:0[0-5]|[689][0-9])[0-9] [0-9]{6} [0-9]{4})$"

# Every four years from 1901 to 2096 have 1,461 days; all of them make 147 x 487 days.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1901-01-01", 147, 487
# One date in five has a day and a month of one digit each, so this many draws are always enough.
REPEATS = 400


def _text(value: str) -> str:
    """A string literal of SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _keyed(key: str, kind: str, turn: str, value: str) -> str:
    """A keyed pseudo-random number of 60 bits for a round and one half of a value."""
    digest = f"sha2(concat_ws(':', {_text(key)}, {_text(kind)}, {turn}, {value}, {_text(key)}), 256)"
    return f"cast(conv(substr({digest}, 1, 15), 16, 10) as bigint)"


def permuted(high: str, low: str, high_size: str, low_size: str, key: str, kind: str, undo: bool = False) -> str:
    """SQL of a struct ``(h, l)``: the Feistel permutation of all pairs below the two sizes."""
    sign = "-" if undo else "+"
    turns = f"sequence({ROUNDS - 1}, 0)" if undo else f"sequence(0, {ROUNDS - 1})"
    new_high = f"pmod(s.h {sign} {_keyed(key, kind, 'i', 's.l')} % {high_size}, {high_size})"
    new_low = f"pmod(s.l {sign} {_keyed(key, kind, 'i', 's.h')} % {low_size}, {low_size})"
    return (
        f"aggregate({turns}, named_struct('h', cast({high} as bigint), 'l', cast({low} as bigint)), "
        f"(s, i) -> if(i % 2 = 0, named_struct('h', {new_high}, 'l', s.l), named_struct('h', s.h, 'l', {new_low})))"
    )


def _power(digits: str) -> str:
    return f"cast(rpad('1', {digits} + 1, '0') as bigint)"


def _digits(number: str, key: str, kind: str, undo: bool) -> str:
    """Permutes a string of 2 to 36 digits among all strings of its length."""
    half = f"(length({number}) div 2)"
    rest = f"(length({number}) - {half})"
    pair = permuted(
        f"substr({number}, 1, {half})", f"substr({number}, {half} + 1)", _power(half), _power(rest),
        key, kind, undo,
    )
    return _let("p", pair, f"concat(lpad(cast(p.h as string), {half}, '0'), lpad(cast(p.l as string), {rest}, '0'))")


def _laid_out(digits: str, original: str) -> str:
    """Puts digits in the places of the original's digits; all other marks stay."""
    place = f"length(regexp_replace(substr({original}, 1, i + 1), '[^0-9]', ''))"
    return (
        f"array_join(transform(split({original}, ''), "
        f"(c, i) -> if(c between '0' and '9', substr({digits}, {place}, 1), c)), '')"
    )


def _luhn(digits: str) -> str:
    """Sum of the digits as the check of card numbers counts them, the last digit once."""
    doubled = "(d * 2) div 10 + (d * 2) % 10"
    return (
        f"aggregate(transform(split(reverse({digits}), ''), (x, i) -> "
        f"{_let('d', 'cast(x as int)', f'if(i % 2 = 1, {doubled}, d)')}), 0L, (a, x) -> a + x)"
    )


def _is_card(digits: str) -> str:
    return f"(length({digits}) between 13 and 19 and {digits} not rlike '^0+$' and {_luhn(digits)} % 10 = 0)"


def _cards(match: str) -> str:
    """The card numbers among groups of digits, each as 32 times its first group plus its number of groups.

    Next to other numbers, a card number is one group, or begins and is spaced like those of a
    large issuer; of two that overlap, the later one counts. Alone it may be spaced in any way.
    """
    def joined(groups: int) -> str:
        return f"array_join(slice(g, j, {groups}), ' ')"

    def valid(groups: int) -> str:
        return _let("v", f"array_join(slice(g, j, {groups}), '')", _is_card("v"))

    groups = (
        f"case when length(element_at(g, j)) > 12 then if({valid(1)}, 1, 0) "
        f"when {joined(4)} rlike '{CARD_IN_FOURS}' and {valid(4)} then 4 "
        f"when {joined(3)} rlike '{CARD_IN_THREE}' and {valid(3)} then 3 else 0 end"
    )
    taken = "if(k = 0 or j + k > s.free, s, named_struct('free', j, 'cards', concat(array(j * 32 + k), s.cards)))"
    among = (
        f"aggregate(sequence(size(g), 1), named_struct('free', size(g) + 1, 'cards', cast(array() as array<int>)), "
        f"(s, j) -> {_let('k', groups, taken)}, s -> s.cards)"
    )
    alone = _let("v", "array_join(g, '')", f"if({_is_card('v')}, array(32 + size(g)), o)")
    return _let("g", f"split({match}, '[ -]')", _let("o", among, f"if(size(o) > 0 or size(g) > 19, o, {alone})"))


def _card(match: str, places: str, key: str, undo: bool) -> str:
    """Replaces the card numbers at ``places``; the groups between them stay."""
    body = _digits("substr(n, 1, length(n) - 1)", key, "card", undo)
    checked = _let("b", body, f"concat(b, cast((10 - {_luhn("concat(b, '0')")} % 10) % 10 as string))")
    dealt = "transform(c, (y, q) -> substr(e, length(array_join(slice(c, 1, q), '')) + 1, length(y)))"
    new = _let("c", "slice(g, r div 32, r % 32)", _let("n", "array_join(c, '')", _let("e", checked, dealt)))
    last = f"if(i = 0, 1, {_let('z', f'{places}[i - 1]', 'z div 32 + z % 32')})"
    parts = f"transform({places}, (r, i) -> {_let('u', last, f'concat(slice(g, u, r div 32 - u), {new})')})"
    rest = _let("z", f"element_at({places}, -1)", "slice(g, z div 32 + z % 32, size(g))")
    joined = f"concat(f[0], array_join(transform(regexp_extract_all({match}, '[ -]', 0), (x, q) -> concat(x, f[q + 1])), ''))"
    whole = _let("g", f"split({match}, '[ -]')", _let("f", f"concat(flatten({parts}), {rest})", joined))
    return f"if(coalesce(size({places}), 0) < 1, {match}, {whole})"


def _phone(match: str, key: str, undo: bool) -> str:
    """The country code, or the area code of a number that begins with 0, stays; all other digits change."""
    lead = f"regexp_extract({match}, '^[+][0-9]{{1,3}}(?=[ .(-])|^0[0-9]{{2,3}}(?=[ /-][0-9]{{6}})|', 0)"
    tail = f"substr({match}, length(k) + 1)"
    new = _let("n", f"regexp_replace({tail}, '[^0-9]', '')", _let("q", _digits("n", key, "phone", undo), _laid_out("q", tail)))
    return _let("k", lead, f"concat(k, {new})")


def _address(match: str, key: str, undo: bool) -> str:
    pair = permuted("o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536", key, "address", undo)
    joined = "concat_ws('.', p.h div 256, p.h % 256, p.l div 256, p.l % 256)"
    octets = f"transform(split({match}, '[.]'), x -> cast(x as int))"
    return _let("o", octets, f"if(array_max(o) < 256, {_let('p', pair, joined)}, {match})")


def _date(match: str, key: str, undo: bool) -> str:
    """Dates come out day first if both numbers could be the month, or if they had the month first.

    A day or month of one digit stays one: the permutation is repeated until it gives such a date.
    """
    pattern = f"if({match} like '____-%', 'yyyy-MM-dd', if({match} like '%.%', 'dd.MM.yyyy', 'dd/MM/yyyy'))"
    padded = f"regexp_replace({match}, '(?<![0-9])([0-9])(?![0-9])', '0$1')"
    parsed = (
        f"coalesce(cast(try_to_timestamp({padded}, f) as date), "
        f"cast(try_to_timestamp({padded}, if(f = 'dd/MM/yyyy', 'MM/dd/yyyy', f)) as date))"
    )
    pair = permuted(f"x div {DAYS_LOW}", f"x % {DAYS_LOW}", str(DAYS_HIGH), str(DAYS_LOW), key, "date", undo)
    next_day = _let("p", pair, f"cast(p.h * {DAYS_LOW} + p.l as int)")
    short_day, short_month = f"{match} rlike '^[0-9][./]'", f"{match} rlike '[./][0-9][./]'"
    fits = _let(
        "a", f"date_add(date'{FIRST_DAY}', v.x)",
        f"(not {short_day} or day(a) < 10) and (not {short_month} or month(a) < 10)",
    )
    step = f"if(w.done, w, {_let('x', 'w.x', _let('y', next_day, "named_struct('x', y, 'done', false)"))})"
    checked = _let("v", step, f"if(v.done, v, named_struct('x', v.x, 'done', {fits}))")
    turns = f"sequence(1, if({short_day} or {short_month}, {REPEATS}, 1))"
    moved = f"aggregate({turns}, named_struct('x', since, 'done', false), (w, turn) -> {checked}, w -> w.x)"
    text = f"date_format(date_add(date'{FIRST_DAY}', moved), f)"
    shortened = (
        f"regexp_replace(regexp_replace({text}, if({short_day}, '^0', '^$'), ''), "
        f"if({short_month}, '(?<=[./])0(?=[0-9][./])', '^$'), '')"
    )
    known = f"t is not null and since between 0 and {DAYS_HIGH * DAYS_LOW - 1}"
    new = _let("since", f"datediff(t, date'{FIRST_DAY}')", f"if({known}, {_let('moved', moved, shortened)}, {match})")
    return _let("f", pattern, _let("t", parsed, new))


def _security(match: str, key: str, undo: bool) -> str:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area = "cast(n[0] as int)"
    pair = permuted(
        f"{area} - if({area} > 666, 2, 1)", "(cast(n[1] as int) - 1) * 9999 + cast(n[2] as int) - 1", "898", "989901",
        key, "security", undo,
    )
    joined = (
        "concat_ws('-', lpad(p.h + if(p.h >= 665, 2, 1), 3, '0'), lpad(p.l div 9999 + 1, 2, '0'), "
        "lpad(p.l % 9999 + 1, 4, '0'))"
    )
    return _let("n", f"split({match}, '-')", _let("p", pair, joined))


def _shifted(half: str, other: str, turn: str, key: str, kind: str, letters: int, undo: bool) -> str:
    """Moves each letter and digit of one half within its alphabet, by keyed steps from the other."""
    sign = "-" if undo else "+"
    step = _keyed(key, kind, turn, f"concat({other}, ':', i)")

    def moved(first: str, size: int) -> str:
        return f"char({ord(first)} + pmod(ascii(c) - {ord(first)} {sign} {step} % {size}, {size}))"

    return (
        f"array_join(transform(split({half}, ''), (c, i) -> case when c between 'a' and 'z' then {moved('a', letters)} "
        f"when c between 'A' and 'Z' then {moved('A', letters)} when c between '0' and '9' then {moved('0', 10)} else c end), '')"
    )


def _letters(value: str, key: str, kind: str, undo: bool, letters: int = 26) -> str:
    """Permutes a name among all strings with letters, digits and marks in the same places."""
    half = f"(length({value}) div 2)"
    turns = f"sequence({ROUNDS - 1}, 0)" if undo else f"sequence(0, {ROUNDS - 1})"
    high = _shifted("s.h", "s.l", "j", key, kind, letters, undo)
    low = _shifted("s.l", "s.h", "j", key, kind, letters, undo)
    return (
        f"aggregate({turns}, named_struct('h', substr({value}, 1, {half}), 'l', substr({value}, {half} + 1)), (s, j) -> "
        f"if(j % 2 = 0, named_struct('h', {high}, 'l', s.l), named_struct('h', s.h, 'l', {low})), s -> concat(s.h, s.l))"
    )


def _email(match: str, key: str, undo: bool) -> str:
    """Everything but the last label (such as ``com``) changes; dots and other marks stay."""
    return _let(
        "e", f"regexp_extract({match}, '[.][^.]*$', 0)",
        _let("n", f"substr({match}, 1, length({match}) - length(e))", f"concat({_letters('n', key, 'email', undo)}, e)"),
    )


def _long_address(match: str, key: str, undo: bool) -> str:
    """The first group stays. An address counts as equal to another if it is spelled the same."""
    new = _letters("n", key, "long address", undo, letters=6)
    return _let("n", f"substr({match}, 5)", f"concat(substr({match}, 1, 4), {new})")


def _rest_97(account: str) -> str:
    """The rest modulo 97 of an account number without spaces, its country and check digits last."""
    value = "if(x between '0' and '9', a * 10 + cast(x as int), a * 100 + ascii(x) - 55)"
    turned = f"split(concat(substr({account}, 5), substr({account}, 1, 4)), '')"
    return f"aggregate({turned}, 0, (a, x) -> cast(({value}) % 97 as int))"


def _account(match: str, key: str, undo: bool) -> str:
    """The country stays, and new check digits make the number valid."""
    body = _letters("b", key, "account", undo)
    unchecked = f"concat(substr(n, 1, 2), '00', {_let('b', 'substr(n, 5)', body)})"
    checked = f"concat(substr(e, 1, 2), lpad(98 - {_rest_97('e')}, 2, '0'), substr(e, 5))"
    place = f"length(replace(substr({match}, 1, i + 1), ' ', ''))"
    laid_out = f"array_join(transform(split({match}, ''), (c, i) -> if(c = ' ', c, substr(u, {place}, 1))), '')"
    new = _let("e", unchecked, _let("u", checked, laid_out))
    valid = f"{_rest_97('n')} = 1 and substr(n, 3, 2) between '02' and '98'"
    return _let("n", f"replace({match}, ' ', '')", f"if({valid}, {new}, {match})")


def _is(match: str, pattern: str) -> str:
    return f"{match} rlike {_text('^(?:' + pattern + ')$')}"


def pseudonym(match: str, places: str, key: str, undo: bool = False) -> str:
    """SQL that turns one candidate into its pseudonym, or leaves it if its check fails.

    ``places`` says where groups of digits hold card numbers, and is null for other candidates.
    """
    return (
        f"case when {places} is not null then {_card(match, places, key, undo)} "
        f"when {match} like '%@%' then {_email(match, key, undo)} "
        f"when {_is(match, DATE)} then {_date(match, key, undo)} "
        f"when {_is(match, ADDRESS)} then {_address(match, key, undo)} "
        f"when {_is(match, LONG_ADDRESS)} then {_long_address(match, key, undo)} "
        f"when {_is(match, SECURITY)} then {_security(match, key, undo)} "
        f"when {_is(match, PHONE)} then {_phone(match, key, undo)} "
        f"when {_is(match, ACCOUNT)} then {_account(match, key, undo)} else {match} end"
    )


def pseudonymise(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """Documents with personal values in ``text`` replaced by pseudonyms.

    Returns the columns of documents, ``n_replaced``, the number of values that changed, and
    ``card_places``, which says for each candidate where card numbers lie among its digits.
    With ``undo`` the same key restores the originals; ``docs`` must then have ``card_places``,
    as digits alone don't tell which of them were a card number. Null texts stay null with 0
    changes; empty texts, repeated rows and empty tables pass unchanged. Other columns are left
    out. The key appears in the query plan, so keep plans of these jobs as secret as the key.
    """
    if undo and "card_places" not in docs.columns:
        raise ValueError("undo needs the column card_places that came with the pseudonyms")
    groups = "m rlike '^[0-9 -]+$' and length(regexp_replace(m, '[^0-9]', '')) > 12"
    places = "card_places[i]" if undo else f"if({groups}, {_cards('m')}, cast(null as array<int>))"
    may_have = F.col("text").rlike("[0-9@]")
    cut = docs.select(
        *DOCUMENT_COLUMNS,
        *(["card_places"] if undo else []),
        F.when(may_have, F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("_found"),
        F.when(may_have, F.split("text", CANDIDATE, -1)).alias("_between"),
    )
    placed = cut.withColumn("_found", F.expr(f"transform(_found, (m, i) -> named_struct('old', m, 'cards', {places}))"))
    new = pseudonym("m.old", "m.cards", key, undo)
    named = placed.withColumn(
        "_found", F.expr(f"transform(_found, m -> named_struct('old', m.old, 'cards', m.cards, 'new', {new}))")
    )
    whole = F.expr("concat(_between[0], array_join(transform(_found, (m, i) -> concat(m.new, _between[i + 1])), ''))")
    changed = F.expr("aggregate(_found, 0, (t, m) -> t + if(m.old = m.new, 0, coalesce(size(m.cards), 1)))")
    has_any = F.size("_found") > 0
    return named.select(
        "doc_id",
        F.when(has_any, whole).otherwise(F.col("text")).alias("text"),
        "lang",
        "source",
        F.when(has_any, F.length(whole)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType).alias("n_chars"),
        F.when(has_any, changed).otherwise(0).alias("n_replaced"),
        F.when(has_any, F.col("_found.cards")).alias("card_places"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "corpus-1") -> DataFrame:
    """All documents with pseudonyms for addresses, dates, and phone, card, account and social security numbers."""
    return pseudonymise(read_table(spark, tables_dir, "documents"), key)

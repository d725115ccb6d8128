"""Entity resolution: match CRM accounts for the same company and merge them into a golden record.

No single attribute is sufficient: unrelated companies share names, and affiliates share phone numbers.
Two accounts match only on a name plus supporting evidence:

* the same core name, and the same street address, phone or website;
* the same core name, postal code and city, unless that name has several house numbers there;
* the same core name, and street addresses one edit apart; or
* core names one edit apart, and the same street address, phone or website.

The same house number in one city or postal code counts as the same street address, regardless of street spelling.

The core name is lowercased and stripped of accents, punctuation and legal suffixes. Its words or letters may be
reordered, and all words but the first may be abbreviated ("Norval Wks"). A phone number of one repeated digit
is ignored as a placeholder. Matches are transitive: each connected component is one company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.text import extract_digits, is_not_blank
from tillhouse.operators.components import with_connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.typos import join_one_edit_apart
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize

# Legal suffixes, which do not help identify a company.
_LEGAL_FORMS = "co company corp corporation gmbh group inc incorporated limited llc llp ltd plc pvt".split()
# Street suffixes, which are often abbreviated or omitted, and unit designators.
_STREET_WORDS = "ave avenue blvd boulevard dr drive lane ln rd road st street".split()
_UNIT_WORDS = "apartment apt flat floor suite unit".split()
# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

# In shorter names, a one-letter difference is more likely a different name than a typo.
_MIN_LETTERS_FOR_TYPO = 6
_MIN_PHONE_DIGITS = 6
# Number of trailing digits to compare; anything before them is a country code or trunk prefix.
_NATIONAL_PHONE_DIGITS = 10

_ADDRESS = (
    "billing_street",
    "billing_city",
    "billing_state",
    "billing_postal_code",
    "billing_country",
)


def resolve_companies(accounts: DataFrame) -> DataFrame:
    """Return the company ID, account count and golden record for each current, non-deleted account.

    ``accounts`` holds current silver accounts with their ``start_at``. The company ID is its lowest
    account ID. Each field comes from the most recently updated account where it is populated, and the
    whole address comes from the account where it is most complete.
    """
    fields = ("customer_name", "phone", "website")
    accounts = accounts.where("NOT is_deleted").selectExpr(
        "id AS customer_id", "start_at", *fields, *_ADDRESS
    )
    accounts = materialize(accounts)
    clustered = with_connected_components(
        accounts, "customer_id", _find_matching_pairs(accounts), "company_id"
    )

    def get_latest_non_blank(name: str) -> Column:
        is_populated = (
            f"{extract_digits(name)} IS NOT NULL"
            if name == "phone"
            else is_not_blank(name)
        )
        return expr(
            f"max_by(trim({name}), struct(start_at, customer_id)) FILTER (WHERE {is_populated}) AS {name}"
        )

    completeness = " + ".join(
        f"int(({is_not_blank(name)}) IS TRUE)" for name in _ADDRESS
    )
    companies = clustered.groupBy("company_id").agg(
        expr("count(*) AS account_count"),
        *map(get_latest_non_blank, fields),
        expr(
            f"max_by(struct({', '.join(_ADDRESS)}), struct({completeness}, start_at, customer_id)) AS address"
        ),
    )
    merged = lookup(
        clustered.select("customer_id", "company_id"), companies, "company_id"
    )
    return merged.selectExpr(
        "customer_id",
        "company_id",
        "account_count",
        "customer_name AS company_name",
        "address.*",
        "phone",
        "website",
    )


def _find_matching_pairs(accounts: DataFrame) -> DataFrame:
    """Return edges between matching accounts. Exact matches on a blocking key link to one representative."""
    blocking_keys = materialize(_build_blocking_keys(accounts))
    representatives = blocking_keys.groupBy("claim").agg(
        expr("min(customer_id) AS b"),
        expr("count(*) > 1 AS is_shared"),
        expr("min(house) <=> max(house) AS is_one_house"),
    )
    representatives = materialize(representatives.where("claim.strong OR is_one_house"))
    shared_keys = materialize(representatives.where("is_shared").select("claim", "b"))
    exact_matches = lookup(blocking_keys, shared_keys, "claim", "inner").selectExpr(
        "customer_id AS a", "b"
    )

    def select_fuzzy_candidates(
        fuzzy_col: str, exact_col: str, condition: str
    ) -> DataFrame:
        """Add digits and initials to the exact join key, since they distinguish buildings, branches and affiliates."""
        return representatives.where(condition).selectExpr(
            f"concat_ws('#', {exact_col}, claim.initials, {extract_digits(fuzzy_col)}) AS certain",
            f"{fuzzy_col} AS spelling",
            "b",
        )

    has_min_length = f"length(claim.name) >= {_MIN_LETTERS_FOR_TYPO}"
    name_candidates = select_fuzzy_candidates(
        "claim.name", "claim.evidence", f"claim.strong AND {has_min_length}"
    )
    candidates = name_candidates.union(
        select_fuzzy_candidates(
            "claim.evidence", "claim.name", "startswith(claim.evidence, 'address:')"
        )
    )
    candidates = materialize(candidates)
    fuzzy_matches = join_one_edit_apart(
        candidates,
        candidates.toDF("certain", "other", "a"),
        "spelling",
        "other",
        ["certain"],
    )
    return exact_matches.unionByName(fuzzy_matches.select("a", "b"))


def _build_blocking_keys(accounts: DataFrame) -> DataFrame:
    """Return one blocking key per account, core name variant and supporting attribute."""
    legal_suffix_pattern = f"( ({'|'.join(_LEGAL_FORMS)})){{1,3}}$"
    stopword_pattern = rf"\b(({'|'.join(_UNIT_WORDS)}) \w+|{'|'.join(_STREET_WORDS)})\b"
    normalized = accounts.selectExpr(
        "customer_id",
        f"split(regexp_replace({_normalize_text('customer_name')}, '^the | and(?= )|{legal_suffix_pattern}', ''), ' ') AS words",
        f"regexp_replace({_normalize_text('billing_street')}, r'{stopword_pattern}', '') AS street",
        f"{_normalize_text('billing_city')} AS city",
        f"replace({_normalize_text('billing_postal_code')}, ' ', '') AS postal_code",
        f"right({extract_digits('phone')}, {_NATIONAL_PHONE_DIGITS}) AS phone",
        r"nullif(regexp_replace(lower(trim(website)), r'^(https?://)?(www\.)?|/$', ''), '') AS website",
    )
    normalized = normalized.withColumn("house", expr(extract_digits("street")))
    # A house number disambiguates an address as well as a city does, and may precede or follow the street name.
    address_parts = (
        "coalesce(house, city), '/', nullif(regexp_replace(street, '[0-9 ]+', ''), '')"
    )
    is_valid_phone = f"length(phone) >= {_MIN_PHONE_DIGITS} AND replace(phone, left(phone, 1), '') <> ''"
    evidence = f"""array(
        struct(concat('address:', {address_parts}) AS evidence, true AS strong),
        struct(concat('house:', house, '/', city) AS evidence, true AS strong),
        struct(concat('house:', house, '/', postal_code) AS evidence, true AS strong),
        struct(IF({is_valid_phone}, concat('phone:', phone), NULL) AS evidence, true AS strong),
        struct(concat('website:', website) AS evidence, true AS strong),
        struct(concat('district:', postal_code, '/', city) AS evidence, false AS strong))"""
    core_name = "array_join(words, '')"
    sorted_letters = f"sort_array(regexp_extract_all({core_name}, '[^0-9]', 0))"
    initials = r"regexp_replace(array_join(slice(words, 2, size(words)), ' '), r'(?<=\p{L})\p{L}+', '')"
    name_variants = f"""array_distinct(array(
        struct({core_name} AS name, '' AS initials),
        struct(concat_ws('', {sorted_letters}, {extract_digits(core_name)}) AS name, '' AS initials),
        struct(IF(length(words[0]) >= {_MIN_LETTERS_FOR_TYPO}, words[0], '') AS name, {initials} AS initials)))"""
    return (
        normalized.selectExpr(
            "customer_id", "house", f"{evidence} AS pieces", f"inline({name_variants})"
        )
        .selectExpr("customer_id", "house", "name", "initials", "inline(pieces)")
        .where("name <> '' AND evidence IS NOT NULL AND (strong OR initials = '')")
        .selectExpr(
            "customer_id", "house", "struct(name, initials, evidence, strong) AS claim"
        )
    )


def _normalize_text(column: str) -> str:
    """Build SQL that normalizes text to lowercase, unaccented, single-spaced words, or null if there are none."""
    unaccented = f"translate(lower({column}), '{_ACCENTED}', '{_UNACCENTED}')"
    return rf"nullif(trim(regexp_replace({unaccented}, r'[^\p{{L}}\p{{M}}\p{{N}}]+', ' ')), '')"


def account_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer account to a company and attach that company's golden record."""
    return resolve_companies(LiveTables.open(spark, data_dir).current_accounts)

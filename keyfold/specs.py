"""Entity specifications: the one place that says what each record kind looks like.

Every entity (business, user, review, tip, checkin, photos) is described once here:
its declared input fields and their JSON kinds, which fields are required, the output
table's columns in order, the primary key (first column is the partition key, the
rest are clustering keys) and the sentinel that replaces an absent value.  The
validators, normalisers, table writers and load checks all derive from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six entity names.  One name is at once the file stem of an export member,
# the tag of a feed line and the name of the output table.
ENTITIES = ("business", "user", "review", "tip", "checkin", "photos")

# JSON kinds a declared input field may hold.
STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
STRING_ARRAY = "array<string>"
BIGINT_ARRAY = "array<bigint>"
OBJECT = "object"  # any JSON object (flattened later)
NESTED_COUNTS = "map<string,map<string,bigint>>"  # check-in time: day -> hour -> count


@dataclass(frozen=True)
class Promoted:
    """A key of the merged business map that becomes a typed column."""

    flat_key: str
    kind: str
    default: object  # value used when the key is absent (None means SQL NULL)
    null_default: bool = False  # True: a JSON null also takes the default


# Business attributes and opening times promoted to columns, in table order.
# Booleans default to false (also for a JSON null); the price range stays NULL;
# wifi and the opening times become '' when absent but stay NULL for a JSON null.
PROMOTED = (
    Promoted("businessacceptscreditcards", BOOLEAN, False, True),
    Promoted("restaurantspricerange2", BIGINT, None, True),
    Promoted("wifi", STRING, ""),
    Promoted("businessparking_garage", BOOLEAN, False, True),
    Promoted("businessparking_street", BOOLEAN, False, True),
    Promoted("businessparking_validated", BOOLEAN, False, True),
    Promoted("businessparking_lot", BOOLEAN, False, True),
    Promoted("businessparking_valet", BOOLEAN, False, True),
    Promoted("bikeparking", BOOLEAN, False, True),
)
DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
DAY_COLUMNS = tuple(Promoted(d, STRING, "") for d in DAYS)

# The eleven user compliment counters, in table order.
COMPLIMENTS = (
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
)

NAN = float("nan")


@dataclass(frozen=True)
class EntitySpec:
    name: str
    # (field, kind) of the declared input schema, in input order
    fields: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    # (column, spark type) of the output table, in table order
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    # column -> sentinel for an absent or null source value
    defaults: dict = field(default_factory=dict)
    id_column: str = ""
    surrogate: str | None = None  # generated id column, if any

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(f for f, _ in self.fields)

    @property
    def partition_key(self) -> str:
        return self.key[0]

    @property
    def compared_columns(self) -> tuple[str, ...]:
        """Columns that decide whether two rows are the same version (ids excluded)."""
        return tuple(c for c in self.column_names if c != self.surrogate)


BUSINESS = EntitySpec(
    name="business",
    fields=(
        ("business_id", STRING), ("name", STRING), ("neighborhood", STRING),
        ("address", STRING), ("city", STRING), ("state", STRING), ("postal_code", STRING),
        ("latitude", DOUBLE), ("longitude", DOUBLE), ("stars", DOUBLE),
        ("review_count", BIGINT), ("is_open", BIGINT), ("attributes", OBJECT),
        ("categories", STRING_ARRAY), ("hours", OBJECT),
    ),
    required=("business_id", "name"),
    columns=(
        ("business_id", "string"), ("name", "string"), ("neighborhood", "string"),
        ("address", "string"), ("city", "string"), ("state", "string"),
        ("postal_code", "string"), ("latitude", "double"), ("longitude", "double"),
        ("stars", "double"), ("review_count", "bigint"), ("is_open", "bigint"),
        ("businessacceptscreditcards", "boolean"), ("restaurantspricerange2", "bigint"),
        ("wifi", "string"), ("businessparking_garage", "boolean"),
        ("businessparking_street", "boolean"), ("businessparking_validated", "boolean"),
        ("businessparking_lot", "boolean"), ("businessparking_valet", "boolean"),
        ("bikeparking", "boolean"), ("categories", "string"),
        ("monday", "string"), ("tuesday", "string"), ("wednesday", "string"),
        ("thursday", "string"), ("friday", "string"), ("saturday", "string"),
        ("sunday", "string"),
    ),
    key=("business_id", "city", "name", "postal_code", "is_open"),
    defaults={
        "neighborhood": "None", "address": "None", "city": "None", "state": "None",
        "postal_code": "None", "latitude": NAN, "longitude": NAN, "stars": NAN,
        "review_count": -1, "is_open": -1,
        **{p.flat_key: p.default for p in PROMOTED if p.default is not None},
        "categories": "",
        **{d: "" for d in DAYS},
    },
    id_column="business_id",
)

USER = EntitySpec(
    name="user",
    fields=(
        ("user_id", STRING), ("name", STRING), ("review_count", BIGINT),
        ("yelping_since", STRING), ("friends", STRING_ARRAY), ("useful", BIGINT),
        ("funny", BIGINT), ("cool", BIGINT), ("fans", BIGINT), ("elite", BIGINT_ARRAY),
        ("average_stars", DOUBLE),
        *((c, BIGINT) for c in COMPLIMENTS),
    ),
    required=("user_id",),
    columns=(
        ("user_id", "string"), ("name", "string"), ("review_count", "bigint"),
        ("yelping_since", "string"), ("friends", "string"), ("useful", "bigint"),
        ("funny", "bigint"), ("cool", "bigint"), ("fans", "bigint"), ("elite", "string"),
        ("average_stars", "double"),
        *((c, "bigint") for c in COMPLIMENTS),
    ),
    key=("user_id",),
    defaults={
        "name": "None", "yelping_since": "None", "review_count": -1, "useful": -1,
        "funny": -1, "cool": -1, "fans": -1, "average_stars": NAN,
        **{c: -1 for c in COMPLIMENTS},
        "friends": "", "elite": "",
    },
    id_column="user_id",
)

REVIEW = EntitySpec(
    name="review",
    fields=(
        ("review_id", STRING), ("user_id", STRING), ("business_id", STRING),
        ("stars", BIGINT), ("date", STRING), ("text", STRING), ("useful", BIGINT),
        ("funny", BIGINT), ("cool", BIGINT),
    ),
    required=("review_id", "user_id", "business_id", "date", "text", "useful", "funny", "cool"),
    columns=(
        ("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
        ("stars", "bigint"), ("date", "string"), ("text", "string"), ("useful", "bigint"),
        ("funny", "bigint"), ("cool", "bigint"),
    ),
    key=("review_id", "business_id", "user_id"),
    id_column="review_id",
)

TIP = EntitySpec(
    name="tip",
    fields=(
        ("text", STRING), ("date", STRING), ("likes", BIGINT), ("business_id", STRING),
        ("user_id", STRING),
    ),
    required=("business_id", "user_id"),
    columns=(
        ("tip_id", "string"), ("text", "string"), ("date", "string"), ("likes", "bigint"),
        ("business_id", "string"), ("user_id", "string"),
    ),
    key=("user_id", "business_id"),
    defaults={"text": "None", "date": "1111-11-11", "likes": -1},
    id_column="tip_id",
    surrogate="tip_id",
)

CHECKIN = EntitySpec(
    name="checkin",
    fields=(("business_id", STRING), ("time", NESTED_COUNTS)),
    required=("business_id", "time"),
    columns=(
        ("checkin_id", "string"), ("business_id", "string"), ("day", "string"),
        ("hour", "string"), ("amount", "bigint"),
    ),
    key=("business_id", "day", "hour"),
    id_column="checkin_id",
    surrogate="checkin_id",
)

PHOTOS = EntitySpec(
    name="photos",
    fields=(
        ("business_id", STRING), ("photo_id", STRING), ("caption", STRING), ("label", STRING),
    ),
    required=("business_id", "photo_id"),
    columns=(
        ("business_id", "string"), ("photo_id", "string"), ("caption", "string"),
        ("label", "string"),
    ),
    key=("business_id", "photo_id"),
    id_column="business_id",
)

SPECS: dict[str, EntitySpec] = {
    s.name: s for s in (BUSINESS, USER, REVIEW, TIP, CHECKIN, PHOTOS)
}


def spec(name: str) -> EntitySpec:
    return SPECS[name]


def ddl(entity: str) -> str:
    """Spark DDL of an entity's output table, in column order."""
    return ", ".join(f"`{c}` {t}" for c, t in SPECS[entity].columns)

"""Schema definitions for the two staging tables and the five star schema tables."""

from dataclasses import dataclass, replace

DEFAULT_TEXT_BYTES = 256


@dataclass(frozen=True)
class Field:
    """A column definition: SQL type, nullability and, for strings, maximum length in UTF-8 bytes."""

    name: str
    type: str
    required: bool = False
    max_bytes: int | None = None


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    ``bookkeeping`` lists the lineage metadata columns, which are stored as null if the writer omits them.
    ``folders`` lists the partition columns. If ``by_load`` is set, the table records which load wrote each
    row and supports appends. If ``keeps_rejects`` is set, it also stores rejected rows.
    """

    name: str
    fields: tuple[Field, ...]
    bookkeeping: tuple[Field, ...] = ()
    folders: tuple[str, ...] = ()
    by_load: bool = True
    keeps_rejects: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def with_types(self, **column_types: str) -> "Table":
        """Return a copy with the given column types overridden, e.g. for narrower ids or higher-precision lengths."""
        unknown_columns = set(column_types) - set(self.columns)
        if unknown_columns:
            raise ValueError(f"{self.name} has no column {sorted(unknown_columns)}")
        return replace(
            self,
            fields=tuple(
                replace(f, type=column_types.get(f.name, f.type)) for f in self.fields
            ),
        )


def text(
    name: str, max_bytes: int = DEFAULT_TEXT_BYTES, required: bool = False
) -> Field:
    return Field(name, "string", required, max_bytes)


def make_unconstrained_fields(**column_types: str) -> tuple[Field, ...]:
    """Build fields without constraints from ``name="sql type"`` keyword arguments."""
    return tuple(Field(name, sql_type) for name, sql_type in column_types.items())


# The rejection reason, the failing column and the source input. All are null for accepted rows.
REJECT_REASON = "reject_reason"
REJECT_COLUMN = "reject_column"
REJECT_SOURCE = "reject_source"
REJECT_COLUMNS = (REJECT_REASON, REJECT_COLUMN, REJECT_SOURCE)

# The warehouse's column names, types and byte limits. User and session ids are 64-bit throughout.
STAGING_EVENTS = Table(
    "staging_events",
    (
        text("artist"),
        text("auth", 10),
        text("first_name"),
        text("gender", 10),
        Field("item_in_session", "smallint"),
        text("last_name"),
        Field("length", "decimal(18,0)"),
        text("level", 6),
        text("location"),
        text("method", 6),
        text("page", 20),
        Field("registration", "bigint"),
        Field("session_id", "bigint"),
        text("song"),
        Field("status", "smallint"),
        Field("ts", "bigint"),
        text("user_agent"),
        Field("user_id", "bigint"),
    ),
    bookkeeping=make_unconstrained_fields(
        file_path="string", line_no="bigint", log_date="date"
    ),
    keeps_rejects=True,
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "smallint"),
        text("artist_id", 20),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        text("artist_location"),
        text("artist_name"),
        text("song_id", 25),
        text("title"),
        Field("duration", "decimal(18,0)"),
        Field("year", "smallint"),
    ),
    bookkeeping=make_unconstrained_fields(file_path="string"),
    keeps_rejects=True,
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("sp_id", "bigint", required=True),
        Field("sp_start_time", "timestamp_ntz", required=True),
        Field("sp_user_id", "bigint", required=True),
        text("sp_level", 6, required=True),
        text("sp_song_id", 25, required=True),
        text("sp_artist_id", 25, required=True),
        Field("sp_session_id", "bigint", required=True),
        text("sp_location"),
        text("sp_user_agent"),
    ),
    bookkeeping=make_unconstrained_fields(log_date="date"),
    keeps_rejects=True,
)

# Users are hash-partitioned by id, so an incremental load rewrites only the partitions containing its users.
NUM_USER_BUCKETS = 16
USERS = Table(
    "users",
    (
        Field("u_id", "bigint", required=True),
        text("u_first_name", required=True),
        text("u_last_name", required=True),
        text("u_gender", 6, required=True),
        text("u_level", 6, required=True),
    ),
    bookkeeping=make_unconstrained_fields(
        last_ts="bigint",
        last_session_id="bigint",
        last_item_in_session="smallint",
        change="string",
        bucket="int",
    ),
    folders=("bucket",),
    keeps_rejects=True,
)

SONGS = Table(
    "songs",
    (
        text("s_id", 25, required=True),
        text("s_title", required=True),
        text("s_artist_id", 25, required=True),
        Field("s_year", "int", required=True),
        Field("s_duration", "decimal(18,0)", required=True),
    ),
    bookkeeping=make_unconstrained_fields(change="string"),
    keeps_rejects=True,
)

# Declared but not enforced: duplicates are stored, and the key audit reports them.
SONG_KEY = ("s_id", "s_title", "s_duration")

ARTISTS = Table(
    "artists",
    (
        text("a_id", 25, required=True),
        text("a_name", required=True),
        text("a_location"),
        Field("a_latitude", "decimal(10,0)"),
        Field("a_longitude", "decimal(10,0)"),
    ),
    keeps_rejects=True,
)

TIME = Table(
    "time",
    (
        Field("t_start_time", "timestamp_ntz", required=True),
        Field("t_hour", "smallint", required=True),
        Field("t_day", "smallint", required=True),
        Field("t_week", "smallint", required=True),
        Field("t_month", "smallint", required=True),
        Field("t_year", "smallint", required=True),
        Field("t_weekday", "smallint", required=True),
    ),
    keeps_rejects=True,
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
CORE_TABLES = STAGING_TABLES + STAR_TABLES

# Schema of parsed events from the collectors: the staging columns, with length not yet rounded.
EVENT_FIELDS = STAGING_EVENTS.with_types(length="decimal(18,5)").fields

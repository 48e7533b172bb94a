"""Declarative specs of the seven catalogue tables.

A spec names the table, its file stem in a dump, its raw column order, its
typed schema, its primary key, its required columns and its references to
parent tables.  The cleaning, checking, export and publish jobs are generic
over these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    """``column`` of the child must equal ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str
    drop_orphans: bool  # True: orphan rows are dropped; False: they reject the table


@dataclass(frozen=True)
class TableSpec:
    name: str
    file_stem: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def raw_schema(self) -> T.StructType:
        """All-string schema in the dump's column order."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])


_S, _I, _B = T.StringType(), T.IntegerType(), T.BooleanType()
_L = T.ArrayType(T.StringType())
_R = T.DecimalType(3, 1)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


TITLE_BASICS = TableSpec(
    name="title_basics",
    file_stem="title.basics",
    schema=_struct(("tconst", _S), ("titleType", _S), ("primaryTitle", _S), ("originalTitle", _S),
                   ("isAdult", _B), ("startYear", _I), ("endYear", _I), ("runtimeMinutes", _I),
                   ("genres", _L)),
    key=("tconst",),
    required=("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult"),
)

NAME_BASICS = TableSpec(
    name="name_basics",
    file_stem="name.basics",
    schema=_struct(("nconst", _S), ("primaryName", _S), ("birthYear", _I), ("deathYear", _I),
                   ("primaryProfession", _L), ("knownForTitles", _L)),
    key=("nconst",),
    required=("nconst", "primaryName"),
)

TITLE_CREW = TableSpec(
    name="title_crew",
    file_stem="title.crew",
    schema=_struct(("tconst", _S), ("directors", _L), ("writers", _L)),
    key=("tconst",),
    required=("tconst",),
    references=(Reference("tconst", "title_basics", "tconst", drop_orphans=False),),
)

TITLE_EPISODE = TableSpec(
    name="title_episode",
    file_stem="title.episode",
    schema=_struct(("tconst", _S), ("parentTconst", _S), ("seasonNumber", _I), ("episodeNumber", _I)),
    key=("tconst",),
    required=("tconst", "parentTconst"),
    references=(Reference("parentTconst", "title_basics", "tconst", drop_orphans=False),),
)

TITLE_PRINCIPALS = TableSpec(
    name="title_principals",
    file_stem="title.principals",
    schema=_struct(("tconst", _S), ("ordering", _I), ("nconst", _S), ("category", _S), ("job", _S),
                   ("characters", _S)),
    key=("tconst", "ordering", "nconst"),
    required=("tconst", "ordering", "nconst", "category"),
    references=(Reference("tconst", "title_basics", "tconst", drop_orphans=True),
                Reference("nconst", "name_basics", "nconst", drop_orphans=True)),
)

TITLE_RATINGS = TableSpec(
    name="title_ratings",
    file_stem="title.ratings",
    schema=_struct(("tconst", _S), ("averageRating", _R), ("numVotes", _I)),
    key=("tconst",),
    required=("tconst", "averageRating", "numVotes"),
    references=(Reference("tconst", "title_basics", "tconst", drop_orphans=False),),
)

TITLE_AKAS = TableSpec(
    name="title_akas",
    file_stem="title.akas",
    schema=_struct(("titleId", _S), ("ordering", _I), ("title", _S), ("region", _S), ("language", _S),
                   ("types", _L), ("attributes", _L), ("isOriginalTitle", _B)),
    key=("titleId", "ordering"),
    required=("titleId", "ordering", "title", "isOriginalTitle"),
    references=(Reference("titleId", "title_basics", "tconst", drop_orphans=True),),
)

# Parents first, so that every reference points at an earlier table.
LOAD_ORDER: tuple[TableSpec, ...] = (
    TITLE_BASICS, NAME_BASICS, TITLE_CREW, TITLE_EPISODE, TITLE_PRINCIPALS, TITLE_RATINGS, TITLE_AKAS,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in LOAD_ORDER}
BY_FILE_STEM: dict[str, TableSpec] = {s.file_stem: s for s in LOAD_ORDER}

# The ratings feed: one row per delivered rating update.
RATING_FEED_SCHEMA = _struct(("tconst", _S), ("averageRating", _S), ("numVotes", _S),
                             ("snapshot_date", T.DateType()), ("received_at", T.TimestampType()))

# Raw lines of a delivery: one row per text line of a delivered file.
LANDING_LINES_SCHEMA = _struct(("file_name", _S), ("line_number", T.LongType()), ("line", _S))


def children_of(table: str) -> list[TableSpec]:
    """Tables holding a reference to ``table``."""
    return [s for s in LOAD_ORDER if any(r.parent == table for r in s.references)]

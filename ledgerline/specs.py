"""Table specifications: members, topics, collections and declared schemas.

Columns bind to the declared names by position.  The declared types are the
ones the filing tables are published with; ``INT`` columns are 32-bit.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str                 # short table name: num, pre, sub, tag
    member: str               # member name inside an envelope file
    topic: str                # topic its messages are published to
    collection: str           # collection its loaded records go to
    columns: tuple            # ((column, type), ...) in positional order
    keyed: bool               # messages carry the adsh as key
    lookup: tuple = field(default=())   # columns the stored collection is clustered on

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def typed(self, kind: str) -> list[str]:
        return [c for c, t in self.columns if t == kind]


# Declared columns of the four filing tables, in file order.
NUM = TableSpec(
    "num", "num.txt", "financial_numbers", "num_data",
    (("adsh", "string"), ("tag", "string"), ("version", "string"), ("coreg", "string"),
     ("ddate", "string"), ("qtrs", "int"), ("uom", "string"), ("value", "double"),
     ("footnote", "string")),
    keyed=True, lookup=("adsh", "tag", "ddate"),
)
PRE = TableSpec(
    "pre", "pre.txt", "presentation_links", "pre_data",
    (("adsh", "string"), ("report", "int"), ("line", "int"), ("stmt", "string"),
     ("inpth", "boolean"), ("rfile", "string"), ("tag", "string"), ("version", "string"),
     ("plabel", "string")),
    keyed=True, lookup=("adsh", "tag", "stmt"),
)
SUB = TableSpec(
    "sub", "sub.txt", "submission_info", "sub_data",
    (("adsh", "string"), ("cik", "int"), ("name", "string"), ("sic", "int"),
     ("countryba", "string"), ("stprba", "string"), ("cityba", "string"), ("zipba", "string"),
     ("baszip", "string"), ("countryinc", "string"), ("stprinc", "string"), ("ein", "string"),
     ("former", "string"), ("changed", "string"), ("afs", "string"), ("wksi", "string"),
     ("fye", "string"), ("form", "string"), ("period", "string"), ("fy", "int"),
     ("fp", "string"), ("filed", "string"), ("accepted", "string"), ("prevrpt", "boolean"),
     ("detail", "string"), ("instance", "string"), ("nciks", "int"), ("aciks", "string")),
    keyed=True, lookup=("adsh", "cik", "name"),
)
TAG = TableSpec(
    "tag", "tag.txt", "tag_info", "tag_data",
    (("tag", "string"), ("version", "string"), ("custom", "boolean"), ("abstract", "boolean"),
     ("datatype", "string"), ("iord", "string"), ("crdr", "string"), ("tlabel", "string"),
     ("doc", "string")),
    keyed=False, lookup=("tag", "version"),
)

TABLES = (NUM, PRE, SUB, TAG)
BY_NAME = {t.name: t for t in TABLES}
BY_MEMBER = {t.member: t for t in TABLES}
BY_TOPIC = {t.topic: t for t in TABLES}

# Topic of free-form objects that are stored unchanged.
README_TOPIC = "readme_info"
README_COLLECTION = "readme_data"

# Every topic the loader maps to a collection.
MAPPED_TOPICS = (NUM.topic, PRE.topic, SUB.topic, TAG.topic, README_TOPIC)
COLLECTION_OF_TOPIC = {**{t.topic: t.collection for t in TABLES}, README_TOPIC: README_COLLECTION}

DLQ_SUFFIX = "_dlq"

# Lineage struct added to every loaded record; timestamp is epoch milliseconds.
KAFKA_METADATA = "struct<topic:string,partition:int,offset:bigint,timestamp:bigint>"

# Columns of the envelope file listing and of the landed message log.
ENVELOPE_COLUMNS = ("path", "modification_time", "length", "content")
MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

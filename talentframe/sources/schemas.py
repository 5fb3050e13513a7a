"""Declared schemas of the raw tables, with keys and limits of the twelve workforce tables.

Tables are always read with these schemas, never inferred, so a file with a
drifted type fails loudly at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(("per_id", S), ("name", S), ("email", S), ("gender", S), ("phone", S)),
    "company": _schema(("comp_id", S), ("ind_id", S), ("website", S)),
    "industry_company": _schema(("ind_id", L), ("comp_id", S)),
    "job_position": _schema(
        ("pos_code", S), ("title", S), ("emp_mode", S), ("pay_rate", L),
        ("pay_type", S), ("job_cate", S), ("comp_id", S),
    ),
    "requires": _schema(("pos_code", S), ("ks_code", S), ("prefer", S)),
    "has_skill": _schema(("per_id", S), ("ks_code", S)),
    "works": _schema(
        ("per_id", S), ("pos_code", S), ("start_date", D), ("end_date", D), ("recorded_at", TS),
    ),
    "gics": _schema(
        ("ind_id", L), ("ind_title", S), ("hierarchy", S), ("description", S), ("parent_id", L),
    ),
    "job_category": _schema(
        ("job_cate", S), ("title", S), ("description", S), ("pay_range_high", I),
        ("pay_range_low", I), ("parent_cate", S),
    ),
    "knowledge_skill": _schema(
        ("ks_code", S), ("cc_code", S), ("func_code", S), ("title", S),
        ("description", S), ("experience", S),
    ),
    "course": _schema(("c_code", S), ("title", S), ("description", S), ("status", S), ("price", I)),
    "teaches": _schema(("c_code", S), ("ks_code", S)),
}

# The tables that are loaded, audited and refreshed together.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Catalogues beside them, only read.
SCHEMAS |= {
    "skill_category": _schema(("cc_code", S), ("func_code", S), ("work_function", S)),
    "core_skill": _schema(("job_cate", S), ("cc_code", S), ("func_code", S)),
    "prerequisite": _schema(("c_code", S), ("required_code", S)),
    "section": _schema(
        ("c_code", S), ("sec_no", S), ("year", I), ("complete_date", D), ("offered_by", S),
        ("format", S), ("price", I),
    ),
}

# Primary keys. has_skill has none; works is keyed by spell once reduced to
# its latest recorded version.
KEYS: dict[str, tuple[str, ...]] = {
    "person": ("per_id",),
    "company": ("comp_id",),
    "industry_company": ("ind_id", "comp_id"),
    "job_position": ("pos_code",),
    "requires": ("pos_code", "ks_code"),
    "works": ("per_id", "pos_code"),
    "gics": ("ind_id",),
    "job_category": ("job_cate",),
    "knowledge_skill": ("ks_code",),
    "course": ("c_code",),
    "teaches": ("c_code", "ks_code"),
}

# Foreign keys: (child table, child column) -> (parent table, parent column).
# company.ind_id is a free-text group code, deliberately not a foreign key.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("has_skill", "per_id", "person", "per_id"),
    ("has_skill", "ks_code", "knowledge_skill", "ks_code"),
    ("works", "per_id", "person", "per_id"),
    ("works", "pos_code", "job_position", "pos_code"),
    ("requires", "pos_code", "job_position", "pos_code"),
    ("requires", "ks_code", "knowledge_skill", "ks_code"),
    ("teaches", "c_code", "course", "c_code"),
    ("teaches", "ks_code", "knowledge_skill", "ks_code"),
    ("job_position", "comp_id", "company", "comp_id"),
    ("job_position", "job_cate", "job_category", "job_cate"),
    ("industry_company", "ind_id", "gics", "ind_id"),
    ("industry_company", "comp_id", "company", "comp_id"),
    ("gics", "parent_id", "gics", "ind_id"),
    ("job_category", "parent_cate", "job_category", "job_cate"),
)

# Columns that may not be NULL: person.name plus the key columns.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "person": ("per_id", "name"),
    "company": ("comp_id",),
    "industry_company": ("ind_id", "comp_id"),
    "job_position": ("pos_code",),
    "requires": ("pos_code", "ks_code"),
    "has_skill": (),
    "works": ("per_id", "pos_code"),
    "gics": ("ind_id",),
    "job_category": ("job_cate",),
    "knowledge_skill": ("ks_code",),
    "course": ("c_code",),
    "teaches": ("c_code", "ks_code"),
}

# Declared column widths of the source schema. A string entry is a maximum
# length in characters; an ("digits", n) entry is a maximum number of digits.
LIMITS: dict[str, dict[str, int | tuple[str, int]]] = {
    "person": {"per_id": 8, "name": 30, "email": 30, "gender": 6, "phone": 10},
    "company": {"comp_id": 10, "ind_id": 20, "website": 40},
    "industry_company": {"ind_id": ("digits", 8), "comp_id": 10},
    "job_position": {
        "pos_code": 10, "title": 40, "emp_mode": 9, "pay_rate": ("digits", 8),
        "pay_type": 6, "job_cate": 25, "comp_id": 10,
    },
    "requires": {"pos_code": 10, "ks_code": 20, "prefer": 3},
    "has_skill": {"per_id": 8, "ks_code": 20},
    "works": {"per_id": 8, "pos_code": 10},
    "gics": {
        "ind_id": ("digits", 8), "ind_title": 50, "hierarchy": 14, "description": 500,
        "parent_id": ("digits", 8),
    },
    "job_category": {
        "job_cate": 25, "title": 50, "description": 100, "pay_range_high": ("digits", 6),
        "pay_range_low": ("digits", 5), "parent_cate": 25,
    },
    "knowledge_skill": {
        "ks_code": 20, "cc_code": 6, "func_code": 1, "title": 50, "description": 150,
        "experience": 8,
    },
    "course": {"c_code": 4, "title": 50, "description": 150, "status": 7, "price": ("digits", 3)},
    "teaches": {"c_code": 4, "ks_code": 20},
}

# Keys of all tables, the catalogues' included.
ALL_KEYS: dict[str, tuple[str, ...]] = KEYS | {
    "skill_category": ("cc_code", "func_code"),
    "core_skill": ("job_cate", "cc_code", "func_code"),
    "prerequisite": ("c_code", "required_code"),
    "section": ("c_code", "sec_no"),
}

# References of all tables: child table and columns, parent table and columns.
# prerequisite.required_code is none, as it also says that nothing is required.
REFERENCES: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...]], ...] = (
    *((child, (column,), parent, (key,)) for child, column, parent, key in FOREIGN_KEYS),
    ("core_skill", ("job_cate",), "job_category", ("job_cate",)),
    ("core_skill", ("cc_code", "func_code"), "skill_category", ("cc_code", "func_code")),
    ("prerequisite", ("c_code",), "course", ("c_code",)),
    ("section", ("c_code",), "course", ("c_code",)),
)

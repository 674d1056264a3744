"""Declarative dataset specs: what a feed looks like and how it is loaded.

A spec names the payload columns in file order with their declared types, says
whether files carry a header (and how header names map to columns), lists the
quality rules, the derived columns, and the business key of the gold table.
Specs are frozen values; :meth:`DatasetSpec.from_dict` builds one from plain
configuration so new datasets need no code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodim.functions.text import decode, fill_missing, initials

TRANSFORM_KINDS = ("initials", "decode", "fill_missing")


@dataclass(frozen=True)
class Transform:
    """One derived column.

    kind ``initials``: ``target`` becomes the initials of ``source``.
    kind ``decode``: ``target`` is looked up in ``mapping``; misses give ``default``.
    kind ``fill_missing``: ``target`` equal to a token (``None`` means NULL)
    becomes ``default``.
    """

    kind: str
    target: str
    source: str | None = None
    mapping: tuple[tuple[str, str], ...] = ()
    tokens: tuple[str | None, ...] = ()
    default: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in TRANSFORM_KINDS:
            raise ValueError(f"unknown transform kind {self.kind!r}; expected one of {TRANSFORM_KINDS}")

    def expr(self) -> Column:
        if self.kind == "initials":
            return initials(F.col(self.source or self.target))
        if self.kind == "decode":
            return decode(F.col(self.source or self.target), dict(self.mapping), self.default)
        return fill_missing(F.col(self.source or self.target), self.tokens, self.default)

    @classmethod
    def from_dict(cls, conf: Mapping[str, Any]) -> Transform:
        mapping = conf.get("mapping", {})
        return cls(
            kind=conf["kind"],
            target=conf["target"],
            source=conf.get("source"),
            mapping=tuple(mapping.items()) if isinstance(mapping, Mapping) else tuple(map(tuple, mapping)),
            tokens=tuple(conf.get("tokens", ())),
            default=conf.get("default"),
        )


@dataclass(frozen=True)
class DatasetSpec:
    """How one feed is read, validated, derived and merged.

    ``columns`` are the declared payload columns in file order as
    ``(name, ddl_type)``.  ``id_column`` is checked first (NULL or negative
    rejects the row, before any transform); ``required`` columns are checked
    after the transforms.  ``key`` is the gold table's business key.
    ``header_names`` maps source header names to column names (matched without
    regard to case).  With ``pass_through`` the feed may carry undeclared
    payload columns; they are kept as they are.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    header: bool
    id_column: str | None = None
    transforms: tuple[Transform, ...] = ()
    header_names: tuple[tuple[str, str], ...] = ()
    pass_through: bool = False
    csv_options: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        names = self.column_names
        if len(set(names)) != len(names):
            raise ValueError(f"{self.name}: duplicate column names")
        if not self.key:
            raise ValueError(f"{self.name}: a merge key is required")
        if not self.required and self.id_column is None:
            raise ValueError(f"{self.name}: at least one quality rule is required")
        for col in (*self.key, *self.required, *([self.id_column] if self.id_column else [])):
            if col not in names:
                raise ValueError(f"{self.name}: column {col!r} is not declared")
        for t in self.transforms:
            if t.target not in names or (t.source and t.source not in names):
                raise ValueError(f"{self.name}: transform {t.kind} refers to an undeclared column")

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> T.StructType:
        """Declared payload schema, in file order."""
        return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))

    def renames(self) -> dict[str, str]:
        return dict(self.header_names)

    @classmethod
    def from_dict(cls, conf: Mapping[str, Any]) -> DatasetSpec:
        """Build a spec from plain configuration (for example parsed JSON)."""
        cols = conf["columns"]
        columns = tuple(cols.items()) if isinstance(cols, Mapping) else tuple(map(tuple, cols))
        header_names = conf.get("header_names", {})
        return cls(
            name=conf["name"],
            columns=columns,
            key=tuple(conf["key"]),
            required=tuple(conf.get("required", ())),
            header=bool(conf["header"]),
            id_column=conf.get("id_column"),
            transforms=tuple(Transform.from_dict(t) for t in conf.get("transforms", ())),
            header_names=tuple(header_names.items()) if isinstance(header_names, Mapping) else tuple(map(tuple, header_names)),
            pass_through=bool(conf.get("pass_through", False)),
            csv_options=tuple(conf.get("csv_options", {}).items()),
        )


def payload_columns(spec: DatasetSpec, available: Sequence[str], reserved: Sequence[str]) -> list[str]:
    """Declared columns first (file order), then undeclared ones when the spec allows them."""
    missing = [c for c in spec.column_names if c not in available]
    if missing:
        raise ValueError(f"{spec.name}: required column(s) absent from input: {', '.join(missing)}")
    extra = [c for c in available if c not in spec.column_names and c not in reserved]
    if extra and not spec.pass_through:
        return list(spec.column_names)
    return list(spec.column_names) + extra

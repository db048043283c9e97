"""Sheet layouts of the weekly workbook. Row and column indices are zero-based."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Header labels used by the agencies, keyed by target column name.
OUTLET_LABELS = {
    "outlet_code": "Código",
    "outlet_name": "Nombre",
    "outlet_type": "Tipo",
    "address": "Dirección",
    "town": "Municipio",
    "postal_code": "CP",
    "agency": "Agencia",
    "operating_days": "Días operativos",
    "area_m2": "Superficie",
    "footfall": "Afluencia",
    "balance": "Saldo",
    "notes": "Notas",
}
ASSIGNMENT_LABELS = {
    "seller_code": "Código vendedor",
    "seller_name": "Nombre",
    "outlet_code": "Código punto de venta",
    "assignment_type": "Tipo",
    "assigned_since": "Desde",
}
SELLER_LABELS = {
    "seller_code": "Código vendedor",
    "seller_name": "Nombre",
    "agency": "Agencia",
    "town": "Municipio",
    "contract_type": "Contrato",
    "weekly_hours": "Horas",
    "hired_on": "Alta",
    "seller_status": "Situación",
    "can_travel": "Movilidad",
    "notes": "Notas",
}
OPTIONAL_SELLER_LABELS = {"garment_size": "Talla"}

# Offset of each field within a shift's block of columns.
BLOCK_OFFSETS = {
    "planned_seller": 0,
    "start_time": 2,
    "end_time": 3,
    "absence_code": 4,
    "substitute_seller": 5,
    "segment": 7,
}


@dataclass(frozen=True)
class RosterSheet:
    """The wide-format roster: positional outlet columns, then one block of columns per shift.

    The caption row holds each block's shift and date, and the label row holds the column headers.
    Thirteen blocks run from Monday morning to Sunday morning.
    """

    name: str = "MAESTRO PUNTO VENTA"
    caption_row: int = 0
    label_row: int = 1
    labels: Mapping[str, str] = field(default_factory=OUTLET_LABELS.copy)
    required: tuple[str, ...] = ("outlet_code", "operating_days")
    blocks: int = 13
    block_width: int = 8
    block_offsets: Mapping[str, int] = field(default_factory=BLOCK_OFFSETS.copy)
    shift_offset: int = 1
    date_offset: int = 2

    @property
    def first_block(self) -> int:
        """The column index where the first shift block starts."""
        return len(self.labels)

    @property
    def width(self) -> int:
        """The number of columns that a sheet needs to hold every block."""
        return self.first_block + self.blocks * self.block_width


@dataclass(frozen=True)
class LabelledSheet:
    """A tabular sheet whose columns are resolved by header label, in any order."""

    name: str
    label_row: int
    labels: Mapping[str, str]
    required: tuple[str, ...] = ()


@dataclass(frozen=True)
class WorkbookLayout:
    """The three sheets of a weekly workbook."""

    roster: RosterSheet = RosterSheet()
    assignments: LabelledSheet = LabelledSheet(
        "Inf Asig Vend-Pv",
        label_row=5,
        labels=ASSIGNMENT_LABELS,
        required=("outlet_code",),
    )
    sellers: LabelledSheet = LabelledSheet("GESCOM", label_row=0, labels=SELLER_LABELS)


DEFAULT_LAYOUT = WorkbookLayout()

"""Column names for the contract table and the reports that refresh it."""

from __future__ import annotations

from dataclasses import dataclass

# Contract table: report records match rows on KEY_COLUMNS and overwrite their VALUE_COLUMNS.
CONTRACT_CODE = "cod_contrato"
CONTRACT_YEAR = "ano_contrato"
START_DATE = "inicio_vigencia"
STATUS = "cod_situ"
KEY_COLUMNS = (CONTRACT_CODE, CONTRACT_YEAR)
VALUE_COLUMNS = (START_DATE, STATUS)
KEY_DDL = f"{CONTRACT_CODE} STRING, {CONTRACT_YEAR} BIGINT"
VALUES_DDL = f"{START_DATE} DATE, {STATUS} STRING"
# Refresh output: the contract's identifiers and its resulting values.
RESULT_COLUMNS = ("id", *KEY_COLUMNS, *VALUE_COLUMNS)
# Export time of the stored values. A refresh that sets this column never moves it backwards.
AS_OF = "as_of"

# Sort orders for deduplication: the last record for each key takes precedence.
ARRIVAL_ORDER = ("received_at", "report_id", "line_no")
FILE_ORDER = ("received_at", "file_id", "record_no")

# Identifies a line in a delivered report. Stored rows with the same key are duplicates.
LINE_KEY = ("report_id", "line_no")


@dataclass(frozen=True)
class Layout:
    """Report header names for each field, trimmed and lowercased."""

    code: str = "cod_cotc"
    year: str = "ano_cotc"
    date: str = "dt_inic_vig"
    status: str = "cod_situ_cotc_atu"

    @property
    def required(self) -> tuple[str, ...]:
        """Required report columns. The status column is optional."""
        return (self.code, self.year, self.date)

    @property
    def mapping(self) -> dict[str, str]:
        """Mapping from report column names to contract table column names."""
        return {
            self.code: CONTRACT_CODE,
            self.year: CONTRACT_YEAR,
            self.date: START_DATE,
            self.status: STATUS,
        }


STANDARD_LAYOUT = Layout()

# Description, supplier and amount. The refresh ignores them.
DESCRIPTIVE_FIELDS = ("txt_obj", "nom_forn", "val_cotc")
REPORT_FIELDS = (*STANDARD_LAYOUT.mapping, *DESCRIPTIVE_FIELDS)

"""quarterwise: payroll against superannuation reconciliation on Apache Spark.

Reads payslip lines, pay-code mappings and contribution payments from
Parquet, CSV, Excel workbooks or any Spark table; works out ordinary time
earnings and the contribution owed per employee and quarter; assigns each
payment to the quarter whose payment window it falls in; and reports the
shortfall or excess.  Everything is composed from DataFrame
transformations, so Spark plans and distributes the work.
"""

from quarterwise.operators.reconcile import KEY, REPORT_COLUMNS, reconcile
from quarterwise.sources.tables import load_payroll

__all__ = ["KEY", "REPORT_COLUMNS", "reconcile", "load_payroll"]

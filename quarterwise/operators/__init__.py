"""DataFrame-to-DataFrame operators: the reconciliation, audits and reports over it."""

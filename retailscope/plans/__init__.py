"""The jobs: cleaning and reporting for each of the three inputs.

``mall``, ``store`` and ``web`` each hold the typing rules of their input,
its cleaning job, audits, summary and named reports.  ``suites`` runs a
whole job end to end, writing the cleaned table once and every report from
it.
"""

"""Sales margin reporting on Spark.

Cleans customer-item sales lines labelled Attic (margin above peers) or
Basement (priced below floor), and builds every manager's and rep's summaries,
detail sheets, workbooks and messages as DataFrame jobs that serve all
recipients in one plan.
"""

"""loomkit: table operators for Spark.

The package turns record-keeping and analytics jobs into Spark plans: scalar
column functions, feature engineering, classification and recommendation,
hierarchy queries over path-keyed trees, XML document shredding and editing,
rule-based table changes, and validation and admission of submitted records.
Every operator takes and returns a ``DataFrame`` so that Catalyst sees one
declarative plan.
"""

__version__ = "0.1.0"

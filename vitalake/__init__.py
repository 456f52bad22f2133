"""vitalake: clinical-record analytics on Spark.

Ingests openEHR compositions and EHR status documents, walks them into
addressable nodes and typed elements, validates them against operational
templates, counts patient cohorts with small-count masking, loads OMOP
vocabularies, transforms records into OMOP CDM tables, converts them to and
from FHIR, and exports or mirrors them incrementally.

Every operator is a function from DataFrames to DataFrames; the jobs in
``vitalake.plans`` wire them to the landing tables of one folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

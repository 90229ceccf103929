"""Spark operators for harvesting, normalizing, reconciling and exporting DCAT catalog metadata.

The package turns fetched catalog pages (RDF/XML, Turtle, N-Triples) into a triple table,
builds typed multilingual dataset records from it, reconciles harvested datasets with the
stored catalog, and exports stored records as DCAT or schema.org statements.  Every operator
is a plain function from DataFrames to DataFrames.
"""

__all__ = ["namespaces"]

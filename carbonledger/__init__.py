"""carbonledger: a Spark-native carbon-footprint warehouse.

Reads the daily business-trip and IT-purchase deliveries of an organisation's
offices, converts office wall times to the reporting zone, harmonises
multilingual labels, resolves route distances, scores greenhouse-gas emissions
per record, loads an insert-only star schema and answers parameterised
questions over it.  Every step is a DataFrame transformation, so the work is
planned by Catalyst and runs distributed.
"""

__version__ = "0.1.0"

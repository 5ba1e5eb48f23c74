"""feedkit: Spark jobs that turn messy delimited feeds and chat streams into analytics tables.

Subpackages:

- ``functions``: column expressions for strict parsing, cleaning and tokenising.
- ``sources``: readers, sinks and catalog access.
- ``operators``: table-level cleansing, joins, aggregates, sketches and layout.
- ``plans``: the batch jobs (feed ingestion, curation, the mixed customer and
  state file, segment reports, chat keywords) and their published queries.
- ``streaming``: the same jobs driven by files arriving in a folder.
"""

__version__ = "0.1.0"

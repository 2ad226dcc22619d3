"""End-to-end jobs that connect operators to storage, quarantine invalid input and are safe to rerun if interrupted.

Every job takes one output folder and follows this layout, so that several jobs can share it::

    pages/                          the page store
    tournaments/  cards/  sets/     collected JSON
    frontier/  catalog/             URLs to fetch next; the merged card catalog
    staging/  warehouse/  support/  Parquet segments, published atomically by the commit markers in _versions/
    rejected/                       files excluded from staging, published in the same version
    quarantine/  reports/           rejected records with their reasons; counts per run
"""

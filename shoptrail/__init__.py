"""shoptrail: Spark jobs that turn captured shopping pages into clean, keyed tables.

The input is a table of already fetched documents (``captures``): listing API
bodies, listing, product, chart, review, seller and store pages, and category
menus.  The jobs classify each capture, extract products, options, price
histories, reviews and sales counts, merge them into the stored tables, and
publish weekly partitioned listing snapshots.  Everything runs as DataFrame
plans; the only Python step is the Arrow-batched HTML stage.
"""

__version__ = "0.1.0"

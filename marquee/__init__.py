"""marquee: content-based film similarity and title search on Spark.

The library turns a raw film-catalog export into a processed catalog of
scaled sparse feature vectors, answers exact nearest-neighbour and title
autocomplete requests for single titles or whole request tables, and keeps
suggestions current over a stream of search-box keystrokes.

Layout:

* ``sources``   -- reading and writing catalog exports and result tables
* ``functions`` -- column expressions (lenient casts, tag tokens, patterns,
  vector distances, display labels)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the request and
  keystroke jobs
"""

__version__ = "0.1.0"

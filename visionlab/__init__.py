"""visionlab: image-classification experiment analytics on Apache Spark.

The package turns the data flow of a CNN comparison study - image folders,
scenario selection, augmentation, fitting, scoring and result analysis - into
DataFrame jobs that run unchanged from a laptop to a large cluster.

Sub-packages:

* ``functions``  - column expressions (seeded draws, name cleaning, logits).
* ``sources``    - readers and writers for image listings, run tables, matrices.
* ``operators``  - DataFrame -> DataFrame building blocks (metrics, analysis,
  datasets, images, classifier, losses).
* ``plans``      - end-to-end jobs composed from the operators.
* ``streaming``  - Structured Streaming versions of the incremental reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""imagelake: labelled-image analytics and classification on Spark.

Scans image listings into DataFrames, derives class labels from paths, turns
pixels into feature vectors, splits and samples reproducibly, trains and
applies MLlib classifiers, and reports class counts, confusion matrices,
quality metrics and experiments as ordinary tables.
"""

__version__ = "0.1.0"

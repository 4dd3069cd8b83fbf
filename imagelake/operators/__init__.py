"""DataFrame-to-DataFrame operators for files, labels, images, features and models."""

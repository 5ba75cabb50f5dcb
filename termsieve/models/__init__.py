"""Features, classifiers, clusters and topics built on the selected terms."""

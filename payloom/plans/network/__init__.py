"""Network analysis jobs that trace relationships and fund flows between parties."""

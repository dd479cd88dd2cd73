"""Change data capture: replicas, history and extracts from change files and change topics."""

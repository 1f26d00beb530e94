"""How jobs use the cluster: the session, folders, intermediate results, saved models and simultaneous actions."""

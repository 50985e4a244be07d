"""Decision tree, clustering, k-NN and regression models for census block measurements."""

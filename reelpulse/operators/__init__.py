"""Generic DataFrame transformations, independent of the film, sensor and visit domains."""

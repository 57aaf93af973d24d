"""The train/test split that holds films out of training for model evaluation."""

# Ids are random, so their last character selects a deterministic 3/16 of the films as the test set.
TRAIN_TEST_SPLIT_EXPR = "if(right(id, 1) IN ('0', '1', '2'), 'test', 'train')"

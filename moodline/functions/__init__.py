"""Column expressions: word tokens, softmax, argmax, class names, trimming and display formats."""

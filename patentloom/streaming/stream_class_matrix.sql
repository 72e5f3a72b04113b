-- uses: class_matrix_build
SELECT * FROM class_matrix_build

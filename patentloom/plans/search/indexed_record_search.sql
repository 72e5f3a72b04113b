-- uses: exam_record_search
SELECT * FROM exam_record_search

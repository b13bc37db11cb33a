"""Common given names by gender and script.

Names that are more often another word or a place when a capitalised word
follows (April, Will, Virginia, Jordan) are left out.
"""

NAMES = {
    ("female", "latin"): """
        Anna Maria Laura Julia Sarah Emma Sofia Clara Elena Alice Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa
        Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela
        Shirley Brenda Pamela Nicole Samantha Katherine Catherine Christine Helen Debra Rachel Carolyn Janet Olivia Heather Diane Julie Joyce Victoria
        Kelly Christina Joan Evelyn Lauren Judith Megan Andrea Cheryl Hannah Jacqueline Martha Gloria Teresa Theresa Ann Anne Sara Kathryn Janice
        Abigail Sophia Frances Judy Isabella Beverly Denise Marilyn Amber Danielle Brittany Diana Natalie Jane Lori Tiffany Alexis Kayla Ava Mia Ella
        Lucy Ellen Chloe Zoe Eleanor Nora Molly Caroline Claire Fiona Gillian Harriet Imogen Isabel Isabelle Joanna Joanne Kate Katie Leah Lily Lydia Matilda
        Naomi Nina Phoebe Rosemary Ruth Sally Sheila Sophie Stella Sylvia Tracy Ursula Valerie Vanessa Vera Wendy Yvonne Zara Audrey Beatrice Bridget Charlotte
        Ingrid Sabine Petra Monika Ursel Renate Helga Karin Brigitte Gisela Erika Christa Elke Ilse Heike Anja Katja Silke Birgit Ute Susanne Martina Nicola Nadine
        Katrin Kathrin Claudia Kerstin Tanja Melanie Simone Jana Lena Leonie Johanna Franziska Annika Greta Frieda Mathilda Luisa Antonia Theresia Hildegard Gertrud
        Marie Nathalie Isabella Sylvie Françoise Monique Jacqueline Valérie Sandrine Véronique Céline Chantal Brigitte Aurélie Émilie Camille Léa Manon Chloé Inès
        Amélie Hélène Élise Élodie Geneviève Margaux Mathilde Pauline Juliette Lucie Océane Marion Anaïs Agnès Odile Colette Simone Thérèse Madeleine Solène Noémie
        Carmen Josefa Isabel Dolores Pilar Ana María Lucía Sofía Paula Marta Cristina Raquel Silvia Beatriz Rocío Mercedes Alicia Inés Irene Rosa Montserrat Nuria
        Yolanda Sonia Encarnación Concepción Ángela Verónica Mónica Gabriela Valentina Camila Ximena Fernanda Daniela Catalina Guadalupe Juana Adriana Alejandra Esperanza
        Giulia Chiara Francesca Federica Giovanna Paola Valentina Alessandra Elisa Ilaria Serena Lucia Caterina Giorgia Beatrice Martina Roberta Simona Bianca Ludovica
        Fernanda Mariana Larissa Juliana Aline Letícia Luana Renata Tatiana Joana Inês Margarida Agnieszka Katarzyna Małgorzata Krystyna Barbara Ewa Elżbieta Zofia Magdalena
        Joanna Aleksandra Natalia Karolina Weronika Zuzanna Hanna Jadwiga Halina Jana Eva Lenka Kateřina Lucie Tereza Veronika Zuzana Ivana Jelena Milica Dragana Snežana
        Astrid Sigrid Freja Linnea Maja Elsa Annika Birgitta Kristina Marit Solveig Ingeborg Aino Anneli Marjatta Helena Katariina Femke Anouk Sanne Lotte Marieke Saskia
        Fatima Aisha Ayesha Khadija Zainab Maryam Mariam Layla Leila Noor Nour Yasmin Amina Salma Hana Samira Zeynep Elif Ayşe Fatma Emine Hatice Merve Esra Shirin Nasrin
        Priya Anjali Pooja Neha Sunita Anita Lakshmi Kavita Deepika Divya Shreya Ananya Aishwarya Meera Radha Sita Indira Rani Yuki Sakura Yoko Keiko Haruka Akiko Naoko Emi
        Xiuying Meiling Xiaoling Huong Linh Ngozi Chioma Adaeze Amara Nneka Wanjiru Akinyi Thandiwe Zanele Nomvula Olga Irina Natalia Natalya Tatyana Svetlana Yulia Ekaterina
        Anastasia Oksana Ludmila Galina Larisa Marina Yelena Oxana Daria Polina Ksenia Alina Tamara Raisa Nadezhda Lyudmila""",
    ("male", "latin"): """
        Peter Thomas David Daniel Martin James Lucas Robert Paul Simon John Michael William Richard Joseph Charles Christopher Matthew Anthony Donald
        Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott
        Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan
        Jeremy Walter Christian Keith Roger Terry Harry Sean Shaun Jesse Albert Bruce Willie Gabriel Alan Juan Logan Wayne Ralph Roy Eugene Randy Vincent Russell Louis Philip
        Bobby Johnny Bradley Oliver Oscar Liam Leo Theodore Arthur Alfred Barry Callum Colin Connor Craig Derek Duncan Edmund Edwin Elijah Elliot Felix Finn Fred Frederick
        Geoffrey Gerald Gilbert Gordon Graham Harold Herbert Howard Hugh Hugo Ian Isaac Ivan Jake Jeff Jim Joe Joel Julian Ken Lawrence Leonard Lewis Luke Malcolm
        Marcus Mark Mike Mohammad Neil Nigel Norman Owen Phillip Ray Rodney Rory Ross Sam Sebastian Stanley Steve Stuart Ted Tim Toby Tom Tony Trevor Victor Xavier Zach
        Hans Klaus Jürgen Wolfgang Günter Günther Dieter Manfred Horst Uwe Gerhard Helmut Heinz Werner Bernd Rainer Stefan Andreas Frank Jens Torsten Thorsten Ralf Jörg Matthias
        Markus Sven Holger Dirk Karl Carl Kurt Ernst Friedrich Heinrich Hermann Ludwig Otto Wilhelm Franz Johann Johannes Josef Florian Fabian Tobias Lukas Jonas Moritz Maximilian
        Niklas Philipp Rolf Volker Walther Detlef Eberhard Erich Georg Gregor Jan Joachim Konrad Lars Lothar Norbert Olaf Reinhard Rüdiger Siegfried Ulrich Udo Axel Emil
        Jean Pierre Michel André Philippe Alain Jacques Bernard Marcel Daniel Roger Robert Claude Christian Nicolas Laurent Christophe Frédéric Stéphane Sébastien Julien
        Guillaume Olivier François Antoine Mathieu Matthieu Maxime Alexandre Benoît Cédric Clément Damien Didier Émile Étienne Fabrice Gaston Gérard Gilles Guy Henri Hervé Jérôme
        Jérémy Léon Loïc Luc Marc Mathis Maurice Pascal Patrice Raphaël Rémi Rémy René Romain Théo Thierry Tristan Valentin Yann Yves Baptiste Bastien Quentin Arnaud Bruno
        José Antonio Manuel Francisco Javier Carlos Jesús Miguel Ángel Rafael Pedro Alejandro Fernando Luis Sergio Pablo Jorge Alberto Álvaro Diego Adrián Raúl Enrique Ramón Vicente
        Iván Rubén Óscar Andrés Joaquín Santiago Eduardo Víctor Roberto Jaime Mario Ignacio Alfonso Salvador Ricardo Marcos Emilio Julio Guillermo Gonzalo Tomás Agustín Mateo Gustavo
        Héctor Esteban Felipe Arturo Ernesto Rodrigo Giuseppe Giovanni Marco Andrea Luca Francesco Alessandro Matteo Lorenzo Davide Riccardo Stefano Paolo Roberto Luigi Pietro Salvatore
        Vincenzo Domenico Filippo Giorgio Massimo Enzo Fabio Claudio Dario João António Paulo Luiz Lucas Thiago Tiago Rui Nuno Gonçalo Vasco Duarte Caio Otávio Piotr Krzysztof Andrzej Tomasz
        Paweł Michał Marcin Jakub Grzegorz Wojciech Łukasz Stanisław Zbigniew Jerzy Kazimierz Mateusz Jiří Petr Pavel Tomáš Jaroslav Václav Miroslav Zdeněk Ondřej Marek Zoran Dragan Goran Nikola
        Milan Lars Anders Erik Johan Nils Sven Bjørn Björn Olav Ole Magnus Gunnar Henrik Mikael Fredrik Håkan Jari Juha Mikko Timo Pekka Antti Jeroen Pieter Willem Hendrik Maarten Sander Joost Bram
        Mohammed Muhammad Mohamed Ahmed Ahmad Ali Hassan Hussein Omar Ibrahim Khalid Youssef Yusuf Mustafa Mahmoud Karim Tariq Abdullah Abdul Bilal Hamza Samir Rashid Mehmet Murat Emre Burak Hüseyin
        Raj Rahul Amit Vijay Sanjay Rajesh Suresh Ramesh Anil Sunil Arjun Rohan Vikram Ravi Deepak Ashok Manoj Arun Krishna Sandeep Hiroshi Takeshi Kenji Haruto Akira Satoshi Kazuo Takashi
        Jianguo Xiaoming Minh Tuan Nguyen Chinedu Emeka Oluwaseun Kwame Kofi Tunde Sipho Thabo Kamau Vladimir Dmitri Dmitry Sergei Sergey Alexei Alexey Aleksandr Mikhail Nikolai Igor Oleg Boris Yuri
        Andrei Andrey Viktor Anatoly Konstantin Maxim Roman Ilya Kirill Ruslan Vadim Vasily Yevgeny Evgeny Grigory Gennady""",
    ("female", "cyrillic"): """
        Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана Екатерина Анастасия Юлия Людмила Галина Марина Валентина Надежда Лариса Оксана Алина
        Дарья Ксения Виктория Александра Полина Софья София Елизавета Тамара Нина Раиса Зинаида Лидия Антонина Зоя Маргарита Евгения Вероника Кристина
        Алёна Алла Инна Жанна Яна Диана Варвара Василиса Наталия Оксана Ганна Олена Тетяна Милица Јелена Драгана Ивана""",
    ("male", "cyrillic"): """
        Иван Пётр Павел Сергей Михаил Николай Александр Алексей Андрей Дмитрий Владимир Евгений Юрий Игорь Олег Виктор Константин Максим Роман
        Артём Антон Денис Илья Кирилл Никита Станислав Вячеслав Василий Григорий Геннадий Борис Анатолий Валерий Виталий Вадим Руслан Тимур Егор Степан
        Фёдор Георгий Леонид Лев Семён Даниил Матвей Петр Артем Федор Семен Глеб Ярослав Владислав Валентин Тарас Богдан Олександр Микола Петро Драган Милан Никола""",
}
NAMES = {group: list(dict.fromkeys(names.split())) for group, names in NAMES.items()}
